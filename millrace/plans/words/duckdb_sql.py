"""DuckDB SQL equivalents of the word queries, run against the raw table."""

_COUNTS_CTE = r"""
WITH counts AS (
    SELECT word, count(*) AS n_occurrences
    FROM (SELECT unnest(regexp_extract_all(text, '[^ \n\r]+')) AS word FROM documents)
    GROUP BY word
)"""

MOST_FREQUENT_WORDS = f"""{_COUNTS_CTE}
SELECT row_number() OVER (ORDER BY n_occurrences DESC, word)::INT AS rank_no, *
FROM counts QUALIFY rank_no <= 5"""

VOCABULARY_SIZE = f"""{_COUNTS_CTE}
SELECT coalesce(sum(n_occurrences), 0)::BIGINT AS n_words, count(*) AS n_distinct_words
FROM counts"""

WORD_COUNT_LINES = (
    f"{_COUNTS_CTE} SELECT word || ' ' || n_occurrences AS line_text FROM counts"
)
