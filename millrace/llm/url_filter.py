"""Allow or block pages using an arbitrarily large list of host and path rules.

Each URL is normalized to the canonical rule format and expanded into the few candidate rules that
could match it. A blocked Bloom filter of the rules discards nearly all candidates map-side. The
remaining ones go through an exact hash join with the rules, which removes the false positives.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    flatten,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
)

from millrace.llm.bloom import BloomFilter
from millrace.llm.columns import wrap_rows, unwrap_rows
from millrace.operators.joins import broadcast_if_small, join_skew_adaptive
from millrace.sources.tables import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    *,
    default: str = ALLOW,
    bits_per_rule: float = 16,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule (see `RULE_SCHEMA`) matches its host and all subdomains when its path is a prefix of the
    URL's path. Rule paths are empty or start with a slash. The longest matching rule takes
    precedence; ties go to the longer host, then to block. Unmatched URLs get a null rule and the
    default verdict.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. URLs may be of any length, and duplicate
    rows are preserved. Rules without a host or verdict are ignored, and a null rule path is treated
    as empty. Either input may be empty. The four output columns replace any existing columns with
    the same names; other columns are preserved.
    """
    normalized_rules = materialize(_normalize_rules(rules), "url-rules")
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    depths, path_lengths = normalized_rules.select(
        collect_set("depth"), collect_set("path_length")
    ).first()
    bloom = BloomFilter.of(normalized_rules, "rule", bits_per_rule)

    url = coalesce(col(url_col).cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    probed_pages = (
        wrap_rows(pages, host=_lower_ascii(host), path=path)
        .withColumn("entries", _entries(sorted(depths), sorted(path_lengths)))
        .withColumn("hits", bloom.possible_hits("entries"))
    )
    # Resolve each distinct candidate list once, so a hot host collapses to a single row.
    candidates = (
        probed_pages.select("hits").distinct().withColumn("rule", explode_outer("hits"))
    )
    precedence = struct(length("rule"), -col("path_length"), "rule", "verdict")
    matches = candidates.join(normalized_rules.hint("shuffle_hash"), "rule")
    best_matches = materialize(
        matches.groupBy("hits").agg(F.max(precedence).alias("best")), "url-cases"
    )
    return unwrap_rows(
        join_skew_adaptive(
            probed_pages, broadcast_if_small(best_matches), ["hits"], "left"
        ),
        host=col("host"),
        path=col("path"),
        rule=col("best.rule"),
        verdict=coalesce("best.verdict", lit(default)),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per ``rule`` (host plus path), with the host's label count as ``depth``."""
    host = col("host")
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    return (
        rules.filter((host != "") & verdict.isNotNull())
        .groupBy(
            concat(_lower_ascii(host), path).alias("rule"),
            size(split(host, r"\.")).alias("depth"),
            length(path).alias("path_length"),
        )
        .agg(max_by(verdict, struct(verdict == BLOCK, verdict)).alias("verdict"))
    )


def _entries(depths: list[int], path_lengths: list[int]) -> Column:
    """Build the candidate rules for ``host`` and ``path`` at the given depths and path lengths."""
    domains = transform(
        lit(depths).cast("array<int>"),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    prefixes = transform(
        lit(path_lengths).cast("array<int>"), lambda n: left("path", n)
    )
    candidates = transform(
        domains,
        lambda domain: transform(prefixes, lambda prefix: concat(domain, prefix)),
    )
    return array_distinct(flatten(candidates))
