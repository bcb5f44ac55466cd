"""Prepare a table of documents for training: clean it, mix its sources and pack it into sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes every stage's result as Parquet and
reads it again for the next one, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.llm import mixing, packing, secret_scan, simhash, toxicity
from mailsieve.llm.queries import default_tokenizer, read
from mailsieve.session import fresh_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not, by a model fitted on the labelled ones."""
    model = toxicity.fit_severity(docs, read(spark, folder, "labels"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    return toxicity.with_severity(rows, model).where(F.col("toxic_chance") < 0.5).select("doc.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of 3-word shingles differ in at most 2 bits."""
    return simhash.without_near_duplicates(docs, shingle=3, radius=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by their kind in brackets and adjust the length of texts that changed."""
    clean = secret_scan.without_secrets("text")
    length = F.when(clean != F.col("text"), F.length(clean)).otherwise(F.col("n_chars"))
    return docs.withColumns({"text": clean, "n_chars": length.cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source's words come near its target."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' ids into sequences of 2048, one row per piece."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder and return the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
