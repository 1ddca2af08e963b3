"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents that may be repeated for several epochs. A document's
virtual finish time is its source's cumulative size up to and including that document, divided by
the source's target. Sorting by finish time interleaves the sources so that every contiguous range
of the output has the target proportions. The output is truncated at the budget.

Only sizes and keys are sorted, using range partitioning, so sources can be of any size. No Python
runs in tasks.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.llm.columns import wrap_rows, digest, unwrap_rows, word_count
from millrace.operators.joins import broadcast_if_small, join_skew_adaptive
from millrace.schemas import from_rows
from millrace.sources.sorted_files import add_row_numbers, write_sorted
from millrace.sources.storage import new_work_dir
from millrace.sources.tables import materialize


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    ``queued`` has one row per input row. ``schedule`` has one row per occurrence of a document in
    the output, with its end offset in words as ``position``.
    """

    keyed_rows: DataFrame
    queued: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, words ``taken``, and its source's size and target."""
        sampled_words = self.schedule.groupBy("entry").agg(F.sum("size").alias("taken"))
        joined = self.queued.join(sampled_words, "entry", "left").fillna(0, "taken")
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: one input row per scheduled occurrence, in schedule order."""
        # Duplicates are rare, so shuffle only those rows for deduplication.
        duplicate_keys = (
            self.queued.groupBy("key").count().filter("count > 1").select("key")
        )
        duplicate_keys = broadcast_if_small(materialize(duplicate_keys, "mix-repeats"))
        rows = self.keyed_rows.select("key", "row")
        deduplicated = rows.join(duplicate_keys, "key", "left_anti").union(
            join_skew_adaptive(rows, duplicate_keys, ["key"]).dropDuplicates(["key"])
        )
        scheduled = join_skew_adaptive(
            self.schedule.select("key", "position"), deduplicated, ["key"]
        )
        return unwrap_rows(scheduled.orderBy("position"))


def build_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code-point order, nulls last."""
    sources = docs.select(col(source).alias("source")).distinct()
    numbered = add_row_numbers(sources, [asc_nulls_last("source")], "number")
    weight = lit([float(value) for value in cycle])[(col("number") - 1) % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> Mixture:
    """Plan a mixture in the proportions given by ``weights`` (source, weight).

    The budget is ``budget_share`` times the corpus word count and is never exceeded. Each target is
    capped at ``max_repeats`` times its source's size, with the excess redistributed to the other
    sources by weight. Documents are never truncated, so a source may miss its target by about one
    document. The result is deterministic for a given input and seed.

    Null is treated as a regular source. Sources without a positive weight are excluded, and
    multiple weights for a source are summed. Null and blank texts have size 0 and are skipped. Ids
    may be null or non-unique; duplicate rows count as separate documents. Ties in finish time are
    broken by hash. Empty input produces an empty mixture. Other columns are preserved, regardless
    of name.
    """
    keyed = wrap_rows(
        docs,
        key=_row_key(docs, text),
        doc_id=col(doc_id),
        source=col(source),
        size=word_count(text),
        lot=xxhash64(lit(seed), doc_id, text),
    )
    # Materialize to make the entry ids stable. They only serve to distinguish duplicate rows.
    entries = keyed.drop("row").withColumn("entry", monotonically_increasing_id())
    entries = materialize(entries, "mix-entries")
    shuffled = _with_cumulative_size(entries, ["source", "lot", "key", "entry"])

    sources = shuffled.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.min(col("position") - col("size")).alias("opening"),
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(
        join_skew_adaptive(sources, weights, ["source"], "left"), "mix-sources"
    )
    budget = budget_share * (sources.select(F.sum("source_size")).first()[0] or 0)
    targets = broadcast_if_small(_with_targets(sources, budget, max_repeats))
    queued = join_skew_adaptive(shuffled, targets, ["source"])

    cumulative_size = (
        col("epoch") * col("source_size") + col("position") - col("opening")
    )
    occurrences = (
        queued.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_repeats - 1))))
        .select(
            (cumulative_size / col("target")).alias("finish"), "key", "entry", "size"
        )
    )
    schedule = _with_cumulative_size(occurrences, ["finish", "key", "entry"])
    return Mixture(keyed, queued, schedule.filter(col("position") <= int(budget)))


def _row_key(docs: DataFrame, text: str) -> Column:
    """Fingerprint the whole row via JSON, which handles any column type. Text is hashed first."""
    other_columns = [
        struct("*")[name].alias(name) for name in docs.columns if name != text
    ]
    return digest(to_json(struct(*other_columns, sha2(text, 256).alias(text))))


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: sources below their cap split the remainder by weight."""
    weight = zeroifnull("weight").cast("double")
    cap = col("source_size") * float(max_repeats)
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * weight
        num_uncapped, uncapped_weight, capped_words = (
            sources.filter(weight > 0)
            .select(
                count_if(~is_capped),
                F.sum(when(~is_capped, weight)),
                zeroifnull(F.sum(when(is_capped, cap))),
            )
            .first()
        )
        if num_uncapped in (0, prev_num_uncapped):
            return sources.withColumn("target", least(cap, words_per_weight * weight))
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_num_uncapped = num_uncapped


def _with_cumulative_size(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Range-sort the rows and add ``position``, the inclusive running total of ``size``.

    The running total is computed per sorted file and offset by the total of the preceding files.
    `write_sorted` bounds the number of files.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "mix-order")
    write_sorted(df, path, sort_keys)
    sorted_df = spark.read.schema(df.schema).parquet(path)
    sorted_df = sorted_df.select("*", "_metadata.file_name", "_metadata.row_index")
    file_totals = dict(sorted(sorted_df.groupBy("file_name").sum("size").collect()))
    file_offsets = zip(
        file_totals, itertools.accumulate(file_totals.values(), initial=0)
    )
    file_offsets = broadcast(
        from_rows(spark, file_offsets, "file_name string, before bigint")
    )
    file_window = Window.partitionBy("file_name").orderBy("row_index")
    position = col("before") + F.sum("size").over(file_window)
    return sorted_df.join(file_offsets, "file_name").select(
        *df.columns, position.alias("position")
    )
