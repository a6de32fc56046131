"""Writers and read-back helpers for job outputs.

Outputs are Parquet (CSV for snapshot exports) under folders the caller owns.
History tables are partitioned by the UTC date of ``scd_from_date`` so that
time-bounded reads prune partitions.  Paths go through Hadoop's FileSystem
API, so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladderlake.schemas import HISTORY_COLUMNS, LEVEL_HISTORY


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def epochs(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the folders ``epoch=<number>`` under ``path``, of which each micro-batch of a stream has one."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [status.getPath().getName() for status in found]
    return [int(name.removeprefix("epoch=")) for name in names if name.startswith("epoch=")]


def write_plain(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], mode: str = "overwrite",
                      bounded_values: bool = False) -> None:
    """Write ``df`` with one folder per value of ``partition_by``; values without rows get no folder.

    ``bounded_values`` says that one value holds a bounded amount of data (one
    ticker's hour of one feed, say): rows are then hash-partitioned on the
    folder columns, so each folder is written by one task as one file, and
    all tasks write in parallel.  Otherwise a rebalance hint lets adaptive
    execution split a large value across tasks and merge small ones.
    """
    if bounded_values:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(n, *partition_by)
    else:
        df = df.hint("rebalance", *partition_by)
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def read_written(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame | None:
    """Read back a Parquet output; when no rows were written there, no rows of ``like``, or None without it.

    A partitioned write without rows leaves a folder without data files, which has no schema.
    """
    nothing = None if like is None else like.limit(0)
    if not path_exists(spark, path):
        return nothing
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return nothing


def write_history(history: DataFrame, path: str, mode: str, notes: tuple[str, ...] = ()) -> None:
    """Write a level history, with further text columns ``notes``, partitioned by the UTC date its versions start."""
    h = history.select(*HISTORY_COLUMNS, *notes).withColumn("from_date", F.date_format("scd_from_date", "yyyy-MM-dd"))
    h.hint("rebalance", "from_date").sortWithinPartitions("ticker", "side", "price", "last_update_id").write.mode(
        mode).partitionBy("from_date").parquet(path)


def read_history(spark: SparkSession, path: str, notes: tuple[str, ...] = ()) -> DataFrame:
    """Read a written level history with its declared schema (partition column dropped)."""
    schema = T.StructType(LEVEL_HISTORY.fields + [T.StructField(c, T.StringType()) for c in (*notes, "from_date")])
    return spark.read.schema(schema).parquet(path).select(*HISTORY_COLUMNS, *notes)


def write_csv(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """CSV with a header; partition values are also kept as ordinary columns in each file."""
    copies = [F.col(c).alias(f"_{c}") for c in partition_by]
    df.select("*", *copies).hint("rebalance", *[f"_{c}" for c in partition_by]).write.mode("overwrite").option("header", True).partitionBy(
        *[f"_{c}" for c in partition_by]).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV written by :func:`write_csv` back as text columns."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.option("header", True).schema(schema).csv(path).select(*columns)
