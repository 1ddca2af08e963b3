"""Bucketing of numeric values into labelled ranges."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from millrace.functions import ColumnOrName, as_column


def bucketize(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    null_label: str | None = None,
) -> Column:
    """Return the value's bucket label. Lower edges are inclusive and upper edges are exclusive."""
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    if list(edges) != sorted(set(edges)):
        raise ValueError(f"edges must ascend: {list(edges)}")
    value = as_column(value)
    bucket_expr = when(value.isNull(), null_label)
    for edge, label in zip(edges, labels):
        bucket_expr = bucket_expr.when(value < edge, label)
    return bucket_expr.otherwise(labels[-1])
