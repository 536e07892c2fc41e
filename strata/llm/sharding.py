"""Contiguous shards of nearly equal byte size, from global prefix sums.

Rows are put in id order over many partitions and stored.  The sums of all partitions give
each one its starting offset, so a second pass knows every row's place in the whole table
without moving it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from strata.llm.columns import unused


def shard_by_bytes(rows: DataFrame, order: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 within the shard) to each row.

    Shards follow the order of ``order`` (nulls first, ties in any order).  A row belongs to
    the shard in whose equal part of the total size its middle lies, so shard sizes differ
    from the target by at most one row's size.  ``size`` holds whole numbers of at least 1.
    Existing columns named ``shard`` or ``slot`` are replaced.  Pass narrow rows: they are
    sorted and stored once.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    sized = rows.select(*(F.col(f"`{c}`") for c in columns))
    part, shard, slot, first, last = unused(sized, "part", "shard_", "slot_", "first", "last")
    # Rows of one id may be many; the hash spreads them over partitions.
    stored = sized.repartitionByRange(order, F.xxhash64(*(F.col(f"`{c}`") for c in columns)))
    stored = stored.sortWithinPartitions(order).withColumn(part, F.spark_partition_id()).checkpoint()
    totals = stored.groupBy(part).agg(F.sum(size).alias("bytes"), F.count("*").alias("n")).orderBy(part).collect()
    before, rank, starts = 0, 0, {}
    for t in totals:
        starts[t[part]] = (before, rank)
        before, rank = before + t["bytes"], rank + t["n"]
    whole = before

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = position = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if offset is None:
                offset, position = starts[batch.column(part)[0].as_py()]
            sizes = batch.column(size).to_numpy().astype(np.int64)
            ends = offset + np.cumsum(sizes)
            # In floats, so that no product overflows; the result stays monotonic.
            middle = (ends - sizes / 2) / whole
            numbers = np.minimum((middle * shards).astype(np.int32), shards - 1)
            places = np.arange(position, position + len(sizes))
            offset, position = int(ends[-1]), position + len(sizes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(numbers, pa.int32()), pa.array(places, pa.int64())],
                names=[*batch.schema.names, shard, slot],
            )

    schema = StructType([*stored.schema.fields, StructField(shard, IntegerType()), StructField(slot, LongType())])
    placed = stored.mapInArrow(place, schema)
    firsts = {r[shard]: r[first] for r in placed.groupBy(shard).agg(F.min(slot).alias(first)).collect()}
    base = F.get(F.array(*(F.lit(firsts.get(i, 0)).cast("long") for i in range(shards))), F.col(shard))
    return placed.select(
        *(F.col(f"`{c}`") for c in columns), F.col(shard).alias("shard"), (F.col(slot) - base).alias("slot")
    )
