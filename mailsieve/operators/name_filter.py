"""A compact approximate copy of a list of names, small enough to ship to the places that screen sign-ups.

The copy is a Bloom filter in blocks of 4 KiB. A name's XXH64 (of its UTF-8 bytes, seed 42) picks its block by the upper
34 bits, and places in that block by the lower 30: the lowest 15 are the first place, the next 15 with the last bit set
are the step to each further place. So one look-up reads one block, and a filter of any size can be spread over tasks.
As a file, the filter is one big-endian 64-bit word with the number of places per name, then all blocks in order.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.session import materialize

#: 64-bit words of a block.
BLOCK_WORDS = 512
BLOCK_BITS = BLOCK_WORDS * 64


def filter_size(n: int, fp_rate: float) -> tuple[int, int]:
    """(blocks, places per name) of a filter that takes at most ``fp_rate`` of unlisted names for listed ones."""
    bits_a_name = -math.log(fp_rate) / math.log(2) ** 2
    return max(1, math.ceil(n * bits_a_name / BLOCK_BITS)), max(1, round(bits_a_name * math.log(2)))


def _block(name: Column, blocks: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(name), 30) % F.lit(blocks)


def _places(name: Column, places: int) -> list[Column]:
    h = F.xxhash64(name)
    step = F.shiftrightunsigned(h, 15).bitwiseAND(F.lit(BLOCK_BITS - 1)).bitwiseOR(F.lit(1))
    return [(h.bitwiseAND(F.lit(BLOCK_BITS - 1)) + step * F.lit(i)).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int")
            for i in range(places)]


def name_filter(names: DataFrame, blocks: int, places: int) -> DataFrame:
    """(block, words): every block of the filter of the names in ``domain``, with its 64-bit words in order."""
    set_bits = names.select(_block(F.col("domain"), blocks).alias("block"),
                            F.explode(F.array(*_places(F.col("domain"), places))).alias("place"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % 64)
    clear = names.sparkSession.range(blocks * BLOCK_WORDS).select(
        F.floor(F.col("id") / BLOCK_WORDS).alias("block"), (F.col("id") % BLOCK_WORDS).cast("int").alias("word"),
        F.lit(0).cast("long").alias("bits"))
    words = set_bits.select("block", F.floor(F.col("place") / 64).cast("int").alias("word"), bit.alias("bits"))
    words = words.unionByName(clear).groupBy("block", "word").agg(F.bit_or("bits").alias("bits"))
    return words.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("words"))


def maybe_listed(domains: DataFrame, parts: DataFrame, blocks: int, places: int) -> DataFrame:
    """The rows of ``domains`` whose ``domain`` the filter holds: all listed ones, and a few others.

    Each row meets the one block that can hold it. Spark ships the whole filter to every task while it is below the
    session's broadcast threshold, and otherwise sends rows to the tasks that hold their block.
    """
    at = _places(F.col("domain"), places)
    held = reduce(and_, [F.getbit(F.get("words", F.shiftright(p, 6)), p % 64) == 1 for p in at])
    met = domains.withColumn("block", _block(F.col("domain"), blocks)).join(parts, "block")
    return met.where(held).select(*domains.columns)


def fitted_filter(names: DataFrame, fp_rate: float = 0.002) -> tuple[DataFrame, int, int]:
    """(blocks as a written table, their number, places per name) for the distinct names in ``domain``."""
    blocks, places = filter_size(names.count(), fp_rate)
    return materialize(name_filter(names, blocks, places)), blocks, places


def filter_chunks(parts: DataFrame, places: int, name: str) -> DataFrame:
    """(name, nth, content) of the file that holds the filter."""
    digits = F.array_join(F.transform("words", lambda w: F.lpad(F.hex(w), 16, "0")), "")
    head = parts.sparkSession.range(1).select(F.lit(-1).cast("long").alias("nth"), F.unhex(F.lit(f"{places:016x}")).alias("content"))
    body = parts.select(F.col("block").alias("nth"), F.unhex(digits).alias("content"))
    return head.unionByName(body).select(F.lit(name).alias("name"), "nth", "content")
