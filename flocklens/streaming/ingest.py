"""Incremental, restartable ingest of newly arrived sighting files.

A file-source stream lists the landing folder, takes at most
``max_files_per_batch`` new files per micro-batch, renames the raw columns
to the table's names and appends to a Parquet table partitioned by
``obs_month`` and ``state_code``.  The checkpoint records which files each
batch took and the file sink commits each batch's files atomically in its
own log, so a run stopped at any point and restarted adds every row
exactly once, and a rerun with no new files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.sources.tables import SIGHTINGS_SCHEMA

# Raw column -> table column; columns not listed keep their names.
RENAMES = {"observation_count": "count_raw", "longitude": "lng", "latitude": "lat",
           "last_edited_date": "last_edited"}
INGEST_COLUMNS = ["obs_id", "common_name", "scientific_name", "subspecies_common_name",
                  "subspecies_scientific_name", "count_raw", "country", "state", "state_code",
                  "county", "locality", "lng", "lat", "observation_date", "duration_minutes",
                  "obs_month", "last_edited"]


def renamed(df: DataFrame) -> DataFrame:
    """Raw export columns under the table's names, values unchanged."""
    return df.select(*[F.col(c).alias(RENAMES.get(c, c)) for c in df.columns])


def sighting_files(spark: SparkSession, landing_dir: str, max_files_per_batch: int = 64,
                   file_glob: str | None = None) -> DataFrame:
    """The landing folder as a stream of sightings."""
    reader = (spark.readStream.schema(SIGHTINGS_SCHEMA)
              .option("maxFilesPerTrigger", int(max_files_per_batch)))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(landing_dir)


def ingest_new_files(spark: SparkSession, landing_dir: str, target_dir: str,
                     checkpoint_dir: str, max_files_per_batch: int = 64,
                     file_glob: str | None = None, timeout_s: float | None = None,
                     partition_by: tuple[str, ...] = ("obs_month", "state_code")) -> None:
    """Process every file not yet ingested, in bounded batches, then stop."""
    files = sighting_files(spark, landing_dir, max_files_per_batch, file_glob)
    stream = renamed(files).select(*INGEST_COLUMNS)
    if partition_by:
        # Few tasks write to each partition folder; salted, so that a busy one still gets several.
        stream = stream.repartition(*partition_by, F.pmod(F.xxhash64("obs_id"), F.lit(8)))
    query = (stream.writeStream.format("parquet")
             .option("path", target_dir)
             .option("checkpointLocation", checkpoint_dir)
             .partitionBy(*partition_by)
             .outputMode("append")
             .trigger(availableNow=True)
             .start())
    try:
        if timeout_s is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()


def ingested_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """The ingested table in column order (reads only committed batches)."""
    return spark.read.parquet(target_dir).select(*INGEST_COLUMNS)
