"""DuckDB reference SQL for the expected results of the ratings queries on the raw tables."""

from millrace.plans.duckdb_terms import round_divide

_VALID_RATING_FILTER = """user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
    AND rating BETWEEN 0.5 AND 5"""
_YEAR = "year(make_timestamp(rated_at * 1000000))::INT"
_AVG_RATING = round_divide(
    "sum(rating::DECIMAL(20, 9)) * 1000000000", "count(*) * 1000000000", 2
)

_SILVER_CTES = f"""
WITH ratings AS (
    SELECT user_id, movie_id, rated_at, max(rating) AS rating, {_YEAR} AS rating_year
    FROM film_ratings WHERE {_VALID_RATING_FILTER} GROUP BY user_id, movie_id, rated_at
), listed AS (
    SELECT movie_id, title, nullif(genres, '') AS genres
    FROM films WHERE movie_id IS NOT NULL AND title <> ''
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY title DESC, films.genres DESC NULLS LAST) = 1
), mentions AS (
    SELECT * FROM (SELECT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM listed)
    WHERE genre <> '(no genres listed)'
), scores AS (
    SELECT movie_id, count(*) AS n_ratings, {_AVG_RATING} AS avg_rating
    FROM ratings GROUP BY movie_id HAVING count(*) >= 50
)"""

SILVER_RATINGS = f"{_SILVER_CTES} SELECT * FROM ratings"

RATINGS_OF_2018 = f"{SILVER_RATINGS} WHERE rating_year = 2018"

SILVER_FILMS = (
    f"{_SILVER_CTES} SELECT *, string_split(genres, '|') AS genres_array FROM listed"
)

TOP_FILMS = f"""{_SILVER_CTES}
SELECT movie_id, title, n_ratings, avg_rating FROM scores JOIN listed USING (movie_id)"""

GENRE_POPULARITY = f"""{_SILVER_CTES}
SELECT genre, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_films,
    {_AVG_RATING} AS avg_rating
FROM ratings JOIN mentions USING (movie_id) GROUP BY genre"""

TOP_FILMS_BY_GENRE = f"""{_SILVER_CTES}
SELECT genre,
    row_number() OVER (
        PARTITION BY genre ORDER BY avg_rating DESC, n_ratings DESC, movie_id)::INT AS rank_no,
    movie_id, title, n_ratings, avg_rating
FROM scores JOIN mentions USING (movie_id) QUALIFY rank_no <= 3"""

USER_ACTIVITY = f"""{_SILVER_CTES}
SELECT user_id, count(*) AS n_ratings, {_AVG_RATING} AS avg_rating FROM ratings GROUP BY user_id"""

USER_PROFILES = f"""{_SILVER_CTES}, habits AS (
    SELECT user_id, count(*) AS n_ratings, min(day) AS first_date, max(day) AS last_date,
        count(DISTINCT day) AS n_active_days, avg(rating) AS avg_rating,
        avg(film_mean) AS avg_film_rating
    FROM (
        SELECT *, make_timestamp(rated_at * 1000000)::DATE AS day,
            avg(rating) OVER (PARTITION BY movie_id) AS film_mean
        FROM ratings)
    GROUP BY user_id
), favourites AS (
    SELECT user_id, genre, count(*) AS n FROM ratings JOIN mentions USING (movie_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) = 1
)
SELECT habits.*, genre AS top_genre, coalesce(n, 0) AS n_top_genre
FROM habits LEFT JOIN favourites USING (user_id)"""

RATINGS_BY_YEAR = f"""{_SILVER_CTES}
SELECT rating_year, count(*) AS n_ratings, {_AVG_RATING} AS avg_rating,
    count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_films
FROM ratings GROUP BY rating_year"""

RATINGS_WITH_FILMS = f"""{_SILVER_CTES}
SELECT user_id, movie_id, rated_at, rating, title, genres
FROM ratings JOIN listed USING (movie_id)"""

FILM_COVERAGE = f"""{_SILVER_CTES}
SELECT movie_id,
    CASE WHEN title IS NULL THEN 'unlisted' WHEN count(rating) > 0 THEN 'rated'
        ELSE 'unrated' END AS coverage,
    title, count(rating) AS n_ratings
FROM listed FULL JOIN ratings USING (movie_id) GROUP BY movie_id, title"""

NEXT_RATINGS = f"""{_SILVER_CTES}
SELECT user_id, movie_id, rated_at, rating,
    lead(movie_id) OVER history AS next_movie_id,
    lead(rating) OVER history AS next_rating,
    lead(rated_at) OVER history - rated_at AS seconds_to_next
FROM ratings WINDOW history AS (PARTITION BY user_id ORDER BY rated_at, movie_id)"""

NUMBERED_RATINGS = f"""{_SILVER_CTES}
SELECT row_number() OVER (ORDER BY rated_at DESC, user_id, movie_id) AS row_no,
    user_id, movie_id, rated_at, rating
FROM ratings"""

LATEST_RATINGS = f"""{_SILVER_CTES}
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC)
    <= count(*) OVER (PARTITION BY user_id) // 5 AS held_out
FROM (
    SELECT * FROM ratings QUALIFY rated_at = max(rated_at) OVER (PARTITION BY user_id, movie_id))"""

MERGED_RATINGS = f"""{_SILVER_CTES}, winners AS (
    SELECT * FROM rating_changes WHERE {_VALID_RATING_FILTER}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id, rated_at ORDER BY changed_at DESC, rating DESC) = 1
)
SELECT user_id, movie_id, rated_at, coalesce(winners.rating, ratings.rating) AS rating,
    {_YEAR} AS rating_year, changed_at,
    CASE WHEN winners.rating IS NULL THEN 'kept' WHEN ratings.rating IS NULL THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM ratings FULL JOIN winners USING (user_id, movie_id, rated_at)"""

MERGE_OUTCOMES = f"SELECT * EXCLUDE (changed_at) FROM ({MERGED_RATINGS})"

RELEASE_YEARS = r"""
SELECT movie_id, title, regexp_extract(title, '\(([0-9]{4})\) *$', 1)::INT AS release_year
FROM films WHERE regexp_matches(title, '\([0-9]{4}\) *$')"""

_CSV_FIELDS_CTE = """
WITH lines AS (
    SELECT file_name, line_no,
        [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
         FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM csv_lines WHERE line_no > 1 AND line_text <> ''
)"""


def _is_invalid_integer(field: str) -> str:
    return f"""({field} IS NOT NULL AND
        (NOT regexp_full_match({field}, '-?[0-9]+') OR try_cast({field} AS BIGINT) IS NULL))"""


PARSED_RATING_LINES = rf"""{_CSV_FIELDS_CTE}, checked AS (
    SELECT *, len(fields) <> 4 OR {_is_invalid_integer("fields[1]")} OR {_is_invalid_integer("fields[2]")}
        OR coalesce(NOT regexp_full_match(fields[3], '-?[0-9]+(\.[0-9]+)?'), false)
        OR {_is_invalid_integer("fields[4]")} AS malformed,
        CASE WHEN NOT malformed THEN fields END AS good
    FROM lines WHERE starts_with(file_name, 'ratings_')
)
SELECT file_name, line_no, good[1]::BIGINT AS user_id, good[2]::BIGINT AS movie_id,
    good[3]::DOUBLE AS rating, good[4]::BIGINT AS rated_at, malformed
FROM checked"""

PARSED_FILM_LINES = f"""{_CSV_FIELDS_CTE}, checked AS (
    SELECT *, len(fields) <> 3 OR {_is_invalid_integer("fields[1]")} AS malformed,
        CASE WHEN NOT malformed THEN fields END AS good
    FROM lines WHERE starts_with(file_name, 'movies_')
)
SELECT file_name, line_no, good[1]::BIGINT AS movie_id, good[2] AS title, good[3] AS genres,
    malformed
FROM checked"""
