"""Adding up arrays that are too many for one task, as a tree."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values in one block of an array, and partial sums that one task of the first level adds up per block.
BLOCK = 65_536
LOTS = 64


def in_blocks(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """An array as rows (block, values), to be added up by ``tree_sum``."""
    for start in range(0, len(values), BLOCK):
        part = values[start : start + BLOCK].tobytes()
        yield pa.RecordBatch.from_pydict({"block": pa.array([start // BLOCK], pa.int32()), "values": pa.array([part], pa.binary())})


def tree_sum(parts: DataFrame, kind: str) -> DataFrame:
    """(block, values): the sum of all rows of each block; ``kind`` is the numpy type of the values.

    The partial sums of a block first go to as many as 64 tasks, whose sums go to one. A task holds one block at a
    time.
    """
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, None
        for batch in batches:
            for own, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(values.as_buffer(), kind)
                if own == block:
                    total += part
                    continue
                if total is not None:
                    yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "values": [total.tobytes()]})
                block, total = own, part.copy()
        if total is not None:
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "values": [total.tobytes()]})

    parts = parts.withColumn("lot", F.spark_partition_id() % LOTS)
    for keys in (["block", "lot"], ["block"]):
        dealt = parts.repartition(*keys).sortWithinPartitions(*keys).select("block", "values")
        parts = dealt.mapInArrow(added, "block int, values binary")
    return parts


def summed(rows: DataFrame, term: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None], kind: str) -> np.ndarray:
    """The sum over all partitions of the array that ``term`` makes of each; empty if none makes one.

    Every task has to make arrays of one length, which must be bounded: the sum is returned to the driver.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = term(batches)
        if found is not None:
            yield from in_blocks(found)

    blocks = tree_sum(rows.mapInArrow(partial, "block int, values binary"), kind).orderBy("block").collect()
    return np.concatenate([np.frombuffer(r["values"], kind) for r in blocks] or [np.empty(0, kind)])
