"""Region reads that prefer a local partitioned copy over the full source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.sources.tables import SIGHTINGS_SCHEMA


def _has_files(spark: SparkSession, pattern: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return found is not None and len(found) > 0


def partitioned_source_read(spark: SparkSession, state: str, month: int | None = None,
                            local_dir: str | None = None,
                            remote_path: str | None = None) -> DataFrame:
    """One region's (and month's) raw rows.

    ``local_dir`` is a copy partitioned as ``obs_month=<m>/state_code=US-<xx>``.
    When it holds the requested partition, only those folders are listed and
    read (partition pruning).  Otherwise the full source at ``remote_path``
    is read with the region and month as pushed-down filters.  A local copy
    must hold whole partitions: a present partition hides the remote source.
    """
    code = "US-" + state
    month_part = "*" if month is None else str(int(month))
    if local_dir and _has_files(spark, f"{local_dir.rstrip('/')}/obs_month={month_part}/state_code={code}"):
        df = (spark.read.option("basePath", local_dir)
              .parquet(f"{local_dir.rstrip('/')}/obs_month={month_part}/state_code={code}"))
        cols = [c for c in SIGHTINGS_SCHEMA.fieldNames() if c in df.columns]
        return df.select(*cols)
    if remote_path is None:
        raise ValueError("no local partition and no remote source given")
    df = spark.read.schema(SIGHTINGS_SCHEMA).parquet(remote_path).filter(F.col("state_code") == code)
    if month is not None:
        df = df.filter(F.col("obs_month") == F.lit(int(month)))
    return df
