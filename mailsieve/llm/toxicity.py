"""Toxicity as ordered severity grades, by a cumulative-link model on the words of a text.

One weight per word serves all grades; ordered thresholds on the weighted sum separate them. The model gives the
chance of every grade or more, and their sum is the expected severity.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsieve.session import materialize

#: By default so many labelled documents at most train the model, taken in order of a hash; and so many words get a weight.
SAMPLE_ROWS = 20_000
VOCABULARY = 2_000
#: A word must differ between toxic and clean texts by so many standard errors.
CERTAIN = 2.5
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class SeverityModel:
    """Word weights and the ascending thresholds between grades 0, 1, ..."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def chances(self, text: str) -> np.ndarray:
        """The chance that the text has grade 1 or more, 2 or more, and so on."""
        weights = self.weights
        known = weights.keys() & set(WORD.findall(text.lower()))
        return _sigmoid(sum(map(weights.__getitem__, sorted(known))) - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit_thresholds(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_words: int, n_grades: int,
                   penalty: float = 0.02, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) of the cumulative-link model by gradient descent with per-weight steps.

    ``rows`` and ``columns`` name the words each text holds. The thresholds stay ordered because all but the first are
    kept as the logarithm of their distance from the one before.
    """
    n = len(grades)
    share = np.array([(grades >= g).mean() for g in range(1, n_grades)]).clip(1e-3, 1 - 1e-3)
    start = np.maximum.accumulate(np.log(1 / share - 1) + np.arange(n_grades - 1) * 1e-3)
    p = np.concatenate((np.zeros(n_words), start[:1], np.log(np.diff(start))))
    mean, square = np.zeros_like(p), np.zeros_like(p)
    at = np.arange(n)
    for step in range(1, steps + 1):
        gaps = np.exp(p[n_words + 1 :])
        thresholds = p[n_words] + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(rows, p[columns], n)
        above = np.column_stack((np.ones(n), _sigmoid(score[:, None] - thresholds), np.zeros(n)))
        slope = above * (1 - above)
        chance = np.maximum(above[at, grades] - above[at, grades + 1], 1e-12)
        low, high = slope[at, grades] / chance, slope[at, grades + 1] / chance  # at the grade's own two thresholds
        by_threshold = np.bincount(grades, low, n_grades)[1:] - np.bincount(grades, high, n_grades)[:-1]
        tails = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate((-np.bincount(columns, (low - high)[rows], n_words) + penalty * p[:n_words],
                                   tails[:1], tails[1:] * gaps)) / n
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        p = p - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return p[:n_words], p[n_words] + np.concatenate(([0.0], np.cumsum(np.exp(p[n_words + 1 :]))))


def severity_grades(marked: Column) -> Column:
    """Grades for texts that are only labelled toxic or not, from how many telling words a toxic one holds."""
    return F.when(marked >= 5, 3).when(marked >= 2, 2).otherwise(1)


def fit_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                 vocabulary: int = VOCABULARY) -> SeverityModel:
    """Fit the model on at most ``sample_rows`` documents with a label (doc_id, toxic).

    Of rows with the same id, one counts, chosen by a hash of its text. The ``vocabulary`` words that tell toxic and
    clean texts apart most surely get a weight.
    Words enter by how much more often, or less, toxic texts hold them. The labels know no grades, so a toxic text's
    grade follows from the number of words in it that clean texts hardly ever use. Null labels and texts are left out,
    and without both kinds of label the model calls nothing toxic.
    """
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(
        F.min(F.struct(F.xxhash64("text"), "text"))["text"].alias("text"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    held = materialize(texts.select("doc_id", "toxic", words.alias("words")))
    n_toxic, n_clean = held.agg(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)).first()
    if not n_toxic or not n_clean:
        return SeverityModel({}, np.array([60.0]))
    toxic, clean = F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)
    odds = F.log((toxic + 0.5) / (n_toxic + 1.0)) - F.log((clean + 0.5) / (n_clean + 1.0))
    certainty = F.abs(odds) / F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    told = (held.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(odds.alias("odds"), certainty.alias("certainty"), F.count(F.lit(1)).alias("n"))
            .where((F.col("n") > 2) & (F.col("certainty") > CERTAIN))
            .orderBy(F.desc("certainty"), "word").limit(vocabulary).collect())
    place = {r["word"]: i for i, r in enumerate(told)}
    telling = [r["word"] for r in told if r["odds"] > 2.5]
    known = F.array(*map(F.lit, place)).cast("array<string>")
    marked = F.size(F.array_intersect("words", F.array(*map(F.lit, telling)).cast("array<string>")))
    sample = held.select(F.when(F.col("toxic") > 0, severity_grades(marked)).otherwise(0).alias("grade"),
                         F.array_intersect("words", known).alias("words")).collect()
    grades = np.array([r["grade"] for r in sample])
    present = np.unique(grades)  # grades that no text has would leave their thresholds free
    rows = np.repeat(np.arange(len(sample)), [len(r["words"]) for r in sample])
    columns = np.array([place[w] for r in sample for w in r["words"]], np.int64)
    weights, thresholds = fit_thresholds(rows, columns, np.searchsorted(present, grades), len(place), len(present))
    return SeverityModel(dict(zip(place, weights.tolist())), thresholds)


def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``toxic_chance`` (of any grade above 0) and ``severity``, the expected grade, from each whole text.

    A null text counts as empty. Columns of the same names are replaced.
    """
    kind = T.StructType().add("toxic_chance", "double").add("severity", "double")

    @F.pandas_udf(kind)
    def graded(texts: pd.Series) -> pd.DataFrame:
        chances = [model.chances(t or "") for t in texts]
        return pd.DataFrame({"toxic_chance": [c[0] for c in chances], "severity": [c.sum() for c in chances]},
                            dtype="float64")

    found = docs.withColumn("_graded", graded("text"))
    return found.withColumns({n: F.col("_graded")[n] for n in kind.names}).drop("_graded")
