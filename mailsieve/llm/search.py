"""Exact top-k search by inner product, on an impact-ordered index read score at a time.

Every block of vectors is indexed by dimension: its values are cut into segments by their number of bits, the
quantised impact. A query adds up segments in descending order of impact times its own weight. It stops once the
most that unread segments could add proves all but a few vectors out, and scores those exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
FEW = 64


class ImpactIndex:
    """The posting segments of one block of whole-number vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.segments, dims, tops, drops = [], [], [], []
        for d, column in enumerate(vectors.T):
            size = np.abs(column)
            bits = np.frexp(size.astype(np.float64))[1]
            levels = np.unique(bits)[::-1]
            most = [int(size[bits == b].max()) for b in levels] + [0]
            for b, top, below in zip(levels, most, most[1:]):
                if top:
                    rows = np.flatnonzero(bits == b)
                    self.segments.append((d, rows, column[rows]))
                    dims.append(d), tops.append(top), drops.append(top - below)
        self.dims, self.tops, self.drops = (np.array(x, np.int64) for x in (dims, tops, drops))

    def search(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the k best vectors with another id; ties go to the smaller id."""
        weight = np.abs(query)[self.dims] if len(self.dims) else self.tops
        order = np.argsort(-weight * self.tops, kind="stable")
        unread = (weight * self.drops).sum() - np.cumsum((weight * self.drops)[order])
        scores = np.zeros(len(self.ids), np.int64)
        members = np.flatnonzero(self.ids != own_id)
        checks = set(np.linspace(0, len(order), 9, dtype=int)[4:-1])
        for nth, s in enumerate(order):
            d, rows, values = self.segments[s]
            scores[rows] += query[d] * values
            if nth in checks and len(members) > k:
                # a member's score can still move by what is unread, up or down
                sure = np.partition(scores[members], -k)[-k] - unread[nth]
                members = members[scores[members] + unread[nth] >= sure]
                if len(members) <= FEW:
                    break
        exact = self.vectors[members] @ query
        best = np.lexsort((self.ids[members], -exact))[:k]
        return self.ids[members][best], exact[best]


def quantised(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null for a vector that is null or holds a null or non-finite one."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k vectors with the highest inner product.

    Both tables hold vec_id and vector, an array of whole numbers; null vectors take no part. Vectors with the
    query's own id are left out, and ties go to the smaller id. Repeated queries are answered once, repeated
    vectors are found repeatedly. Where lengths differ, missing components count as zero. Blocks of queries meet
    blocks of vectors, so no task holds more than one of each.
    """
    vectors, queries = (t.select("vec_id", "vector").where(F.col("vector").isNotNull()) for t in (vectors, queries))
    queries = queries.distinct()

    def dealt(rows: DataFrame, own: str, other: str, n_own: int, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_own)).cast("int")
        return rows.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    n_vectors, n_queries = (max(1, -(-t.count() // BLOCK)) for t in (vectors, queries))
    left = dealt(vectors, "v", "q", n_vectors, n_queries).groupBy("v", "q")
    right = dealt(queries, "q", "v", n_queries, n_vectors).groupBy("v", "q")

    def searched(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        width = max((len(v) for t in (block, asked) for v in t["vector"]), default=0)
        found = []
        if len(block) and len(asked):
            index = ImpactIndex(block["vec_id"].to_numpy(), _matrix(block["vector"], width))
            for query_id, query in zip(asked["vec_id"], _matrix(asked["vector"], width)):
                ids, scores = index.search(query, query_id, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = left.cogroup(right).applyInPandas(searched, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
