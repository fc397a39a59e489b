"""Map-side deduplication before selecting the latest row per key.

Spark sorts all of a task's rows to aggregate string columns. Dropping superseded rows in a
streaming pass uses bounded memory and leaves only a few rows per key to sort.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Approximate maximum number of rows buffered per task, regardless of input size.
HELD_ROWS = 1 << 18


def _latest(
    keys: Sequence[str], order: Sequence[str], batches: list[pa.RecordBatch]
) -> pa.Table:
    rows = pa.Table.from_batches(batches)
    sort_keys = [(name, "ascending") for name in order]
    sort_indices = pc.sort_indices(
        rows.select(order).combine_chunks(), sort_keys, null_placement="at_start"
    )
    sorted_rows = (
        rows.select(keys).take(sort_indices).append_column("_place", sort_indices)
    )
    latest = sorted_rows.group_by(list(keys), use_threads=False).aggregate(
        [("_place", "last")]
    )
    return rows.take(latest["_place_last"])


def _deduplicate_batches(
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= limit:
            latest = _latest(keys, order, buffer)
            buffer = latest.to_batches()
            n_buffered = len(latest)
            if n_buffered > limit // 2:
                yield from buffer
                buffer, n_buffered = [], 0
    if buffer:
        yield from _latest(keys, order, buffer).to_batches()


def drop_superseded(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Partially deduplicate ``rows``, keeping each key's latest by ``order`` (nulls sort first)."""
    return rows.mapInArrow(
        partial(_deduplicate_batches, keys, order, HELD_ROWS), rows.schema
    )
