"""Session settings the jobs rely on, and shared locations for checkpoints and outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Feed bodies may be declared in any Java charset (windows-1252 included), and bodies that do not
# decode cleanly must not fail the job: validity is tested explicitly, so decoding replaces bad bytes.
_SQL_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings every job in this package assumes."""
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system, so there the setting is required. In a local session
    without it, a folder under the system temp directory is chosen and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = os.path.join(os.environ.get("TMPDIR", "/tmp"), "mailsieve-checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, never used folder below the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/mailsieve/{purpose}-{uuid.uuid4().hex}"


def materialize(df):
    """Write a stage table to the shared checkpoint folder and continue from it.

    This cuts the lineage (a lost executor recomputes from the written table, not from the raw
    inputs) and keeps later plans small. It is a reliable checkpoint, never a local one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, *by: str):
    """Write a large stage table as compressed Parquet, one folder per value of ``by``, and continue from the files.

    Later stages then read only the columns and the folders that they need.
    """
    path = fresh_dir(df.sparkSession, "stage")
    df.write.option("compression", "zstd").partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def broadcast_if_small(df, rows: int = 200_000):
    """The table marked for broadcast if a count shows that it has no more than ``rows`` rows, else as it is."""
    return F.broadcast(df) if df.count() <= rows else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def input_fingerprint(spark: SparkSession, paths) -> tuple:
    """(path, total bytes, latest modification time) of each input, from file-system metadata only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        size, mtime = 0, 0
        if fs.exists(p):
            files = fs.listFiles(p, True)
            while files.hasNext():
                st = files.next()
                size += st.getLen()
                mtime = max(mtime, st.getModificationTime())
        out.append((path, size, mtime))
    return tuple(out)
