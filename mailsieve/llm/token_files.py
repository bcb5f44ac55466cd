"""Token counts of flat token files that have no index.

A file is a run of unsigned ids in which an end id closes each document. Blocks of a file are searched for end ids
on their own; a running maximum over the blocks then tells each where the document it begins in has started.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsieve.session import materialize

BLOCK_BYTES = 1 << 22
#: A task reads about so many blocks, and fewer if cores would stay idle.
TASK_BLOCKS = 32


def opened(path: str) -> pa.NativeFile:
    """A file of a shared folder or an object store, to be read from any place."""
    store, name = fs.FileSystem.from_uri(quote(path.replace("s3a:", "s3:", 1), safe="/:@"))
    return store.open_input_file(name)


def _opens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for path in b.column(0).to_pylist():
            try:
                opened(path).close()
            except (OSError, ValueError, NotImplementedError):
                yield pa.RecordBatch.from_arrays([pa.array([path])], ["closed"])


def count_tokens(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, document, n_tokens): the ids of every document in the token files below ``path``.

    Documents are numbered from 0 in each file, and the end id isn't counted. Ids after the last end id form one more
    document. An empty file has none. Ids are little-endian and have ``id_bytes`` bytes (2, 4 or 8); a file whose size
    is no multiple of that fails the job. Files may have any size: each task reads only its own blocks. Only in a store
    that pyarrow can't open does Spark read each file whole, and there a file must stay under 2 GB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long")))
    if files.select("path").limit(1).mapInArrow(_opens, "closed string").isEmpty():
        n = files.agg(F.sum(F.ceil(F.col("length") / block_bytes))).first()[0] or 1
        tasks = min(n, max(n // TASK_BLOCKS, spark.sparkContext.defaultParallelism), 50_000)
        blocks = files.select(F.col("path").alias("file"), "length", starts.alias("at")).repartition(int(tasks)).withColumn(
            "part", F.lit(None).cast("binary"))
    else:
        blocks = files.select(F.col("path").alias("file"), "length", "content", starts.alias("at")).select(
            "file", "length", "at", F.substring("content", F.col("at").cast("int") + 1, F.lit(block_bytes)).alias("part"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for file, length, at, part in zip(*(b.column(i) for i in range(4))):
                length, at = length.as_py(), at.as_py()
                if length % id_bytes:
                    raise ValueError(f"a token file has {length} bytes, no multiple of {id_bytes}")
                if part.is_valid:
                    part = part.as_buffer()
                else:
                    with opened(file.as_py()) as f:
                        part = f.read_at(min(block_bytes, length - at), at)
                    if len(part) < min(block_bytes, length - at):
                        raise ValueError("a token file became shorter while it was read")
                found.append(np.flatnonzero(np.frombuffer(part, f"<u{id_bytes}") == end_id) + at // id_bytes)
            ends = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)], dtype=np.int32)),
                                            pa.array(np.concatenate(found), pa.int64()))
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), b.column(2), ends], ["file", "length", "at", "ends"])

    scanned = materialize(blocks.mapInArrow(searched, "file string, length long, at long, ends array<long>"))
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    stitches = scanned.select("file", "at", F.array_max("ends").alias("last"), F.size("ends").alias("n")).select(
        "file", "at", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    total = F.floor(F.col("length") / id_bytes)
    is_last = F.col("at") + block_bytes >= F.col("length")
    unfinished = is_last & (F.coalesce(F.array_max("ends"), "previous") < total - 1)
    stitched = scanned.join(stitches, ["file", "at"]).select(
        "file", "previous", "first", F.when(unfinished, F.concat("ends", F.array(total))).otherwise(F.col("ends")).alias("ends"))
    lengths = F.transform("ends", lambda end, i: end - 1 - F.when(i == 0, F.col("previous")).otherwise(
        F.get("ends", i - 1)))
    return stitched.select("file", "first", F.posexplode(lengths).alias("nth", "n_tokens")).select(
        "file", (F.col("first") + F.col("nth")).cast("long").alias("document"), "n_tokens")
