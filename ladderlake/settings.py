"""Session conventions shared by every job.

* Instants are ``TimestampType`` in UTC; the session time zone is pinned to UTC
  so that hour truncation and text rendering mean the same everywhere.
* Prices and quantities are ``decimal(18,8)``.
* An open history version ends at the open marker 9999-12-31 23:59:59.999999 UTC.
* Jobs that write take their output folder under the shared folder named by
  ``spark.checkpoint.dir`` (else the session's warehouse folder); they never
  pick a machine-local temporary folder themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(18, 8)

# 9999-12-31 23:59:59.999999 UTC in epoch microseconds: the open-version marker.
OPEN_END_MICROS = 253402300799999999

WORK_DIR_CONF = "spark.checkpoint.dir"


def open_end() -> Column:
    """The open-version marker as a timestamp literal, independent of the session zone."""
    return F.timestamp_micros(F.lit(OPEN_END_MICROS))


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all instants in this library are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder.

    Read from ``spark.checkpoint.dir``; a session without it uses its configured
    warehouse folder (``spark.sql.warehouse.dir``), which a cluster keeps on
    shared storage.
    """
    path = spark.conf.get(WORK_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        path = f"{warehouse.rstrip('/')}/_ladderlake_work" if warehouse else None
    if not path:
        raise ValueError(
            f"{WORK_DIR_CONF} is not set: jobs that write need a shared folder "
            "(for example an object-store or HDFS path) to write their tables to"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/ladderlake/checkpoints")
    return f"{shared_dir(spark)}/ladderlake/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where a plan reads the same expensive input in several branches (the
    chunked window, its per-chunk summary and their join): the input is then
    computed once, and a lost executor recomputes from storage, not from the raw
    tables.
    """
    if df.isStreaming:
        return df
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/ladderlake/checkpoints")
    return df.checkpoint(eager=True)
