"""Map, flat-map and reduce with user-defined Python functions.

Rows are passed to Python in Arrow batches, so 64-bit integers and nulls are preserved as ``int``
and ``None``. Built-in expressions are still far cheaper where available. Tasks may be retried, so
the functions must be deterministic and free of side effects.
"""

import functools
import itertools
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from millrace.functions import ColumnOrName
from millrace.schemas import Schema, as_schema

# A task flushes its partial aggregates once it has buffered this many keys.
MAX_BUFFERED_KEYS = 200_000

_BATCH_ROWS = 10_000

Batches = Iterator[pa.RecordBatch]


def map_rows(
    df: DataFrame,
    func: Callable[..., Any],
    inputs: Sequence[str],
    output: str,
    output_type: DataType,
    keep: Callable[[Any], bool] | None = None,
) -> DataFrame:
    """Add the column ``output = func(*inputs)``, optionally filtering rows on ``keep(output)``.

    Both functions run in one pass, once per row.
    """
    arrow_type = to_arrow_type(output_type)

    def map_partition(batches: Batches) -> Batches:
        for batch in batches:
            results = list(itertools.starmap(func, _rows(batch.select(inputs))))
            mapped = batch.append_column(output, pa.array(results, arrow_type))
            if keep is not None:
                mapped = mapped.filter(
                    pa.array([bool(keep(r)) for r in results], pa.bool_())
                )
            yield mapped

    return df.mapInArrow(
        map_partition, StructType([*df.schema, StructField(output, output_type)])
    )


def map_batches(
    df: DataFrame,
    func: Callable[..., pa.Array | np.ndarray],
    inputs: Sequence[ColumnOrName],
    output: str,
    output_type: DataType,
) -> DataFrame:
    """Add the column ``output = func(*inputs)`` using a vectorized UDF.

    ``func`` takes one Arrow array per input and returns an Arrow or NumPy array of the same length.
    Only the input columns are sent to Python, and rows are never converted to Python objects.
    """
    arrow_type = to_arrow_type(output_type)

    def map_batch(*columns):
        return pa.array(func(*columns), arrow_type)

    return df.withColumn(output, arrow_udf(map_batch, output_type)(*inputs))


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: Schema
) -> DataFrame:
    """Replace each row with the zero or more rows that ``func(*row)`` returns or yields.

    Results are streamed in batches, so the output for a single row need not fit in memory.
    """
    schema = as_schema(schema)
    arrow_schema = to_arrow_schema(schema)

    def flat_map_partition(batches: Batches) -> Batches:
        rows = itertools.chain.from_iterable(map(_rows, batches))
        results = itertools.chain.from_iterable(itertools.starmap(func, rows))
        return _to_record_batches(results, arrow_schema)

    return df.mapInArrow(flat_map_partition, schema)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    combine: Callable[[Any, Any], Any],
    max_buffered_keys: int = MAX_BUFFERED_KEYS,
) -> DataFrame:
    """Reduce the non-null values of each key with an associative, commutative function.

    Without keys, the whole DataFrame is reduced to one row, or none if it has no non-null values.
    Values are combined map-side first, so even a hot key shuffles only a few partial aggregates
    per task. These are then sorted by key and merged in a streaming pass.
    """
    pairs_df = df.select(*keys, value_col).where(col(value_col).isNotNull())
    arrow_schema = to_arrow_schema(pairs_df.schema)

    def reduce_unsorted(rows: Iterator[tuple]) -> Iterator[tuple]:
        buffer = {}
        for row in rows:
            key = row[:-1]
            buffer[key] = combine(buffer[key], row[-1]) if key in buffer else row[-1]
            if len(buffer) >= max_buffered_keys:
                yield from ((*key, result) for key, result in buffer.items())
                buffer.clear()
        yield from ((*key, result) for key, result in buffer.items())

    def reduce_sorted(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in itertools.groupby(rows, key=lambda row: row[:-1]):
            yield *key, functools.reduce(combine, map(operator.itemgetter(-1), group))

    def apply_per_partition(input_df: DataFrame, reducer: Callable) -> DataFrame:
        def reduce_partition(batches: Batches) -> Batches:
            return _to_record_batches(
                reducer(itertools.chain.from_iterable(map(_rows, batches))),
                arrow_schema,
            )

        return input_df.mapInArrow(reduce_partition, pairs_df.schema)

    partial_df = apply_per_partition(pairs_df, reduce_unsorted)
    if keys:
        return apply_per_partition(
            partial_df.repartition(*keys).sortWithinPartitions(*keys), reduce_sorted
        )
    return apply_per_partition(partial_df.repartition(1), reduce_sorted)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*map(_to_pylist, batch.columns))


def _to_pylist(column: pa.Array) -> list:
    if not (pa.types.is_integer(column.type) or pa.types.is_floating(column.type)):
        return column.to_pylist()
    # NumPy converts to Python numbers much faster than Arrow does; masked values become None.
    null_mask = column.is_null().to_numpy(zero_copy_only=False)
    return np.ma.array(column.fill_null(0).to_numpy(), mask=null_mask).tolist()


def _to_record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while chunk := list(itertools.islice(rows, _BATCH_ROWS)):
        columns = zip(zip(*chunk, strict=True), schema.types, strict=True)
        yield pa.record_batch(
            [pa.array(values, dtype) for values, dtype in columns], schema=schema
        )
