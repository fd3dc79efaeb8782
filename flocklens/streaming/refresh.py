"""Keep the page's datasets up to date from newly arrived files only.

Grids and totals are kept as sums that add up.  Each batch of new files is summed
by itself and added to the sums of the batch before; the datasets are then
published from the new sums.  Every batch writes a version of its own and starts
from the last complete version of an earlier batch, so a batch that is repeated
after a stop counts its rows once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.operators.grids import cell_sums
from flocklens.operators.rollups import bird_sums
from flocklens.plans.datasets import SORTED_BY, datasets_from_sums
from flocklens.sources.sinks import write_parquet
from flocklens.sources.tables import SIGHTINGS_SCHEMA
from flocklens.streaming.ingest import sighting_files

SUMS = {"cells": (cell_sums, ["_x", "_y", "month"], ["count", "_flock"]),
        "birds": (bird_sums, ["common_name", "state", "month"], ["birds"])}
LAST_WRITTEN = "species_list"


def latest_version(spark: SparkSession, state_dir: str, before: int | None = None) -> str | None:
    """Folder of the last batch (before number ``before``) whose datasets are complete."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{state_dir}/versions/*/*/{LAST_WRITTEN}/_SUCCESS")
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = {}
    for status in fs.globStatus(done) or []:
        folder = status.getPath().getParent().getParent()
        batch = int(folder.getParent().getName().removeprefix("batch-"))
        if before is None or batch < before:
            versions[batch] = folder.toString()
    return versions[max(versions)] if versions else None


def add_batch(batch: DataFrame, number: int, state_dir: str) -> None:
    """Add one batch of sightings to the sums and publish the datasets from them."""
    spark = batch.sparkSession
    old = latest_version(spark, state_dir, number)
    new = f"{state_dir}/versions/batch-{number}/{uuid.uuid4().hex}"
    sums = {}
    for name, (summarize, keys, values) in SUMS.items():
        total = summarize(batch)
        if old:
            total = (total.unionByName(spark.read.parquet(f"{old}/{name}"))
                     .groupBy(*keys).agg(*(F.sum(v).alias(v) for v in values)))
        sums[name] = spark.read.parquet(write_parquet(total, f"{new}/{name}"))
    datasets = datasets_from_sums(**sums)
    for name in sorted(datasets, key=lambda n: n == LAST_WRITTEN):
        write_parquet(datasets[name], f"{new}/{name}", order_by=SORTED_BY.get(name))


def refresh(spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_batch: int = 64,
            file_glob: str | None = None) -> str:
    """Take in all new files, then return the folder of the current datasets."""
    query = (sighting_files(spark, landing_dir, max_files_per_batch, file_glob).writeStream
             .foreachBatch(lambda batch, number: add_batch(batch, number, state_dir))
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not latest_version(spark, state_dir):
        add_batch(spark.createDataFrame([], SIGHTINGS_SCHEMA), -1, state_dir)
    return latest_version(spark, state_dir)
