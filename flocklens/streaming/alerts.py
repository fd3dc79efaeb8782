"""Alerts for rare species, raised once per species, region and season as reports arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.operators.common import materialize
from flocklens.streaming.ingest import sighting_files

RARE_SHARE = 2000  # a species is rare with fewer than one in so many of a region's reports
LATEST_DAYS = 30  # later reports of a sighting raise no alert
ALERT_COLUMNS = ["species", "state_code", "season_start", "obs_id"]


def common_species(history: DataFrame) -> DataFrame:
    """The species of each region that aren't rare there, by past reports."""
    counted = history.where("common_name <> ''").groupBy("common_name", "state_code").count()
    total = counted.groupBy(F.col("state_code").alias("region")).agg(F.sum("count").alias("total"))
    return (counted.join(total, F.col("state_code").eqNullSafe(F.col("region")))
            .where(F.col("count") * RARE_SHARE >= F.col("total"))
            .select(F.col("common_name").alias("known_name"), "region"))


def season_start(date: str):
    """The latest first of March, June, September or December up to a date."""
    return F.add_months(F.trunc(date, "month"), -(F.month(date) % 3)).cast("date")


def rare_species_alerts(spark: SparkSession, landing_dir: str, history: DataFrame, target_dir: str,
                        checkpoint_dir: str, start: dt.datetime, max_files_per_batch: int = 64,
                        file_glob: str | None = None) -> DataFrame:
    """Read all new files and return every alert so far.

    ``history`` has the reports before ``start`` (UTC), the stream those from then on.
    The stream's state remembers which alerts were raised and its checkpoint
    which files were read, so neither a stop nor a restart repeats an alert.
    Alerts already raised stay when a later history would call the species common.
    """
    known = materialize(common_species(history))
    files = sighting_files(spark, landing_dir, max_files_per_batch, file_glob)
    recent = files.where((F.col("last_edited_date") >= F.lit(start)) & (F.col("common_name") != "")
                         & (F.datediff(F.to_date("last_edited_date"), "observation_date") <= LATEST_DAYS))
    alerts = (recent.join(known, (F.col("common_name") == F.col("known_name"))
                          & F.col("state_code").eqNullSafe(F.col("region")), "left")
              .where("known_name is null")
              .select(F.col("common_name").alias("species"), "state_code",
                      season_start("observation_date").alias("season_start"), "obs_id")
              .dropDuplicates(["species", "state_code", "season_start"]))
    query = (alerts.writeStream.format("parquet").option("path", target_dir)
             .option("checkpointLocation", checkpoint_dir).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(target_dir)
