"""Tables that the daily jobs leave behind, written in versions.

Every write is a version of its own and says which runs it covers. A run's rows are those of the newest complete version
that covers it. So a repeated run replaces its earlier rows also when it has become empty, other runs keep theirs, and a
write that was cut short changes nothing. No file is ever overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from mailsieve.operators import lists
from mailsieve.plans.build import Build
from mailsieve.session import path_exists


def written(table: DataFrame, path: str, runs: DataFrame | None = None) -> DataFrame:
    """Write a table's rows for ``runs``, or all of it, as the newest version, and return them as read from the files."""
    spark, version = table.sparkSession, 0
    while path_exists(spark, f"{path}/rows/version={version}"):
        version += 1
    table.write.partitionBy(*["run_id"] * (runs is not None)).parquet(f"{path}/rows/version={version}")
    covered = spark.createDataFrame([(None,)], "run_id string") if runs is None else runs.select("run_id").distinct()
    covered.write.parquet(f"{path}/runs/version={version}")  # last, as rows count only with it
    return spark.read.schema(table.schema).parquet(f"{path}/rows/version={version}").select(*table.columns)


def newest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table below ``path`` with the newest rows of every run."""
    covered = spark.read.schema("run_id string, version int").parquet(f"{path}/runs").groupBy("run_id").agg(F.max("version").alias("version"))
    covered = covered.withColumnRenamed("run_id", "_run")  # a null run stands for the whole table
    rows = spark.read.schema(StructType([*schema.fields, StructField("version", IntegerType())])).parquet(f"{path}/rows")
    own = F.col("run_id") if "run_id" in schema.names else F.lit(None).cast("string")
    return rows.join(F.broadcast(covered), (rows["version"] == covered["version"]) & own.eqNullSafe(F.col("_run")), "left_semi").select(*schema.names)


def quarantine(build: Build) -> DataFrame:
    """The scan rows of fetches that gave nothing: unusable ones, and usable ones that did not parse."""
    unparsed = build.parsed.where(~F.col("parsed")).select("run_id", "source_id", "fetch_seq")
    usable = F.col("state") == "ok"
    return build.scan.where(~usable).withColumn("reason", F.col("state")).unionByName(
        build.scan.where(usable).join(unparsed.distinct(), ["run_id", "source_id", "fetch_seq"], "left_semi")
        .withColumn("reason", F.lit("unparsed")))


def write_build(build: Build, mode: str, root: str) -> DataFrame:
    """Write a list with its source map, feed health and quarantined fetches, and return the list.

    The dedicated strict list adds greylisted names after policy; their source is "greylist".
    """
    sources = build.source_map
    if mode == "dedicated_strict":
        grey = lists.role_names(build.merged, "grey").select(
            "run_id", F.lit("greylist").alias("source_id"), F.lit("greylist").alias("location"), "domain")
        sources = sources.unionByName(grey.distinct())
    written(sources, f"{root}/source_map", build.runs)
    written(build.health, f"{root}/feed_health", build.runs)
    written(quarantine(build), f"{root}/quarantine", build.runs)
    return written(build.mode_list(mode), f"{root}/list", build.runs)
