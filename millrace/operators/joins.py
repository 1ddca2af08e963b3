"""Equi-joins between fact and dimension tables, including joins on heavily skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from millrace.operators.skew import MAX_GROUP_ROWS
from millrace.sources.tables import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

JoinType = Literal["inner", "left"]

# Hash table overhead per row and per field, excluding the data itself.
_ROW_OVERHEAD_BYTES = 48
_FIELD_OVERHEAD_BYTES = 16


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: str,
    dimension_key: str,
    *,
    how: JoinType = "left",
    prefix: str = "",
) -> DataFrame:
    """Enrich facts with a dimension's non-key columns; a left join gives nulls for unmatched keys.

    ``prefix`` is prepended to the added column names, to support role-playing dimensions. No join
    hint is set: Spark chooses between broadcast and shuffle based on the dimension's size.
    """
    renames = {name: prefix + name for name in dimension.columns} | {
        dimension_key: fact_key
    }
    return facts.join(dimension.withColumnsRenamed(renames), fact_key, how)


def join_skew_adaptive(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split hot fact keys across tasks.

    AQE splits a skewed partition only if both inputs come directly from the join's own shuffles
    and no downstream operator relies on the join's partitioning. A dimension that was just
    aggregated on the join key silently violates the first condition. Null-safe equality partitions
    on derived expressions rather than the key itself, so both conditions hold. Null keys match
    each other.
    """
    renames = {key: f"_dimension_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in renames.items()]
    return facts.join(dimension.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def join_salted(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_counts: DataFrame,
    how: JoinType = "inner",
) -> DataFrame:
    """Run a sort-merge join, salting selected keys to spread their fact rows across tasks.

    ``salt_counts`` has two columns, the key and its number of salt buckets, and may be of any size.
    Only dimension rows with those keys are replicated. The salt is a hash of the fact row, so
    partitioning is deterministic across task retries.
    """
    salt_lookup = broadcast_if_small(salt_counts.toDF(key, "_pieces"))
    num_buckets = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = join_skew_adaptive(df, salt_lookup, [key], "left")
        return joined_df.select(*df.columns, salt.alias("_salt"))

    salted_facts = add_salt(facts, pmod(F.hash(*facts.columns), num_buckets))
    salted_dimension = add_salt(dimension, explode(sequence(lit(0), num_buckets - 1)))
    return salted_facts.join(salted_dimension.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: JoinType = "inner",
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_group_rows: int = MAX_GROUP_ROWS,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed fact table to a dimension whose size grows with it.

    If the dimension's estimated size is small enough, it is broadcast to avoid shuffling the facts.
    Otherwise hot keys are salted. Pass ``counted_on`` to detect hot keys from a table that has a
    similar key distribution to the facts but is cheaper to scan.
    """
    if estimate_size_bytes(dimension) <= max_broadcast_bytes:
        return facts.join(broadcast(dimension), key, how)
    by_key = (facts if counted_on is None else counted_on).groupBy(key)
    salt_counts = by_key.agg(ceil(count("*") / max_group_rows).alias("_pieces"))
    hot_keys = materialize(salt_counts.filter(col("_pieces") > 1), "heavy-keys")
    return join_salted(facts, dimension, key, hot_keys, how)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is at most ``max_bytes``."""
    return broadcast(df) if estimate_size_bytes(df) <= max_bytes else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size as an in-memory hash table, based on its uncompressed values."""
    overhead = _ROW_OVERHEAD_BYTES + _FIELD_OVERHEAD_BYTES * len(df.columns)
    field_sizes = [_estimate_field_bytes(field) for field in df.schema]
    row_bytes = reduce(operator.add, field_sizes, lit(overhead).cast("bigint"))
    return df.select(F.sum(row_bytes)).first()[0] or 0


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a full outer join, flagging which sides have each key as ``in_left`` and ``in_right``."""
    marked_left = left.withColumn("in_left", lit(True))
    marked_right = right.withColumn("in_right", lit(True))
    return marked_left.join(marked_right, list(keys), "full").fillna(
        False, ["in_left", "in_right"]
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Merge changes into the target, updating matched rows and inserting unmatched ones.

    Keys must be unique and non-null in both inputs. With ``version_cols``, an update applies only
    if its version is greater than the target row's (nulls sort lowest), so late and duplicate
    changes are ignored. Columns absent from ``changes`` keep their target values. The result has
    the target's columns plus an ``inserted`` flag.

    Small change sets are broadcast to avoid shuffling the target.
    """
    value_cols = [name for name in changes.columns if name not in keys]
    keys, source_df = list(keys), changes.select(
        *keys, struct(*value_cols).alias("_change")
    )
    existing_df = target.withColumn("_is_stored", lit(True))
    if estimate_size_bytes(changes) <= max_broadcast_bytes:
        matched_keys = target.select(*keys).join(
            broadcast(source_df), keys, "left_semi"
        )
        inserts_df = source_df.join(broadcast(matched_keys), keys, "left_anti")
        merged_df = existing_df.join(broadcast(source_df), keys, "left")
        merged_df = merged_df.unionByName(inserts_df, allowMissingColumns=True)
    else:
        merged_df = existing_df.join(source_df, keys, "full")
    change = col("_change")
    is_insert = isnull("_is_stored")
    should_apply = change.isNotNull()
    if version_cols:
        is_newer = struct(
            *(change[name].alias(name) for name in version_cols)
        ) > struct(*version_cols)
        should_apply &= is_insert | is_newer
    updated_cols = {
        name: when(should_apply, change[name]).otherwise(col(name))
        for name in value_cols
    }
    return merged_df.withColumns(updated_cols).select(
        *target.columns, is_insert.alias("inserted")
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return zeroifnull(octet_length(field.name))
    if isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType)):
        # Each element takes at least two characters in JSON and eight bytes in Spark's row format.
        return 4 * zeroifnull(octet_length(to_json(field.name)))
    return lit(0)
