"""Fetch the files that a manifest selects, with one status per file and attempt.

Each selected URL is mapped onto a readable location: ``url_root`` is replaced by
``source_root`` (a mounted bucket, an object-store URI or a folder), or a table
names the location.  Spark reads the files and writes their rows by month and
region; a bad file doesn't stop the others, it is logged as failed.  The log is
only appended to, and a file is loaded once, however often a run is repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flocklens.sources.listed import DAMAGED, LOADED, load_listed_files, path_exists
from flocklens.sources.manifest import manifest_entries, manifest_selection
from flocklens.sources.tables import FETCH_ATTEMPTS_SCHEMA


def fetch_source_files(spark: SparkSession, manifest: DataFrame, pattern: str,
                       source_root: str, url_root: str, target_dir: str, ledger_dir: str,
                       start: int = 0, limit: int | None = None,
                       locations: DataFrame | None = None) -> DataFrame:
    """Load the selected manifest files not yet fetched and append their statuses.

    Selection is ``manifest_selection(pattern, start, limit)``.  URLs whose
    latest logged attempt is ``ok`` are skipped, so rerunning after a stop
    continues from the ledger.  ``locations`` (url, path) takes the place of the
    two roots where files lie elsewhere.  Returns this run's ledger rows;
    ``loaded_sightings(spark, target_dir)`` reads the rows fetched so far.
    """
    chosen = manifest_selection(manifest, pattern, start, limit).select("position")
    work = manifest_entries(manifest).join(chosen, "position", "left_semi") \
        .select("url", "target_name").dropDuplicates(["url"])
    ledger_exists = path_exists(spark, ledger_dir)
    if ledger_exists:
        ledger = spark.read.schema(FETCH_ATTEMPTS_SCHEMA).parquet(ledger_dir)
        hist = ledger.dropDuplicates(["url", "attempt"]).groupBy("url").agg(
            F.max("attempt").alias("_last"), F.max_by("status", "attempt").alias("_st"))
        work = (work.join(hist, "url", "left")
                .filter(F.col("_st").isNull() | (F.col("_st") != "ok"))
                .select("url", "target_name",
                        (F.coalesce("_last", F.lit(0)) + 1).cast("int").alias("attempt")))
    else:
        work = work.withColumn("attempt", F.lit(1))
    run_id = uuid.uuid4().hex
    if locations is None:
        inside = F.col("target_name").isNotNull() & F.startswith("url", F.lit(url_root))
        rest = F.ltrim(F.substr("url", F.lit(len(url_root) + 1)), F.lit("/"))
        files = work.withColumn("path", F.when(inside, F.concat(F.lit(source_root.rstrip("/") + "/"), rest)))
    else:
        files = work.join(locations.select("url", "path"), "url", "left")
    loaded = load_listed_files(files.select("url", "path"), target_dir).select(
        "url", F.col("status").alias("found"), "rows_loaded")
    ok = F.col("found") == LOADED
    result = files.join(loaded, "url").select(
        "url", "attempt", F.when(ok, "ok").otherwise("failed").alias("status"),
        F.when(ok, F.col("rows_loaded")).alias("row_count"),
        F.when(F.col("path").isNull(), "no location for this URL")
        .when(F.col("found") == DAMAGED, "damaged, or a needed column is missing")
        .when(~ok, "no such file").alias("error"),
        F.current_timestamp().alias("finished_at"), F.lit(run_id).alias("run_id"))
    result.write.mode("append").parquet(ledger_dir)
    return (spark.read.schema(T.StructType(FETCH_ATTEMPTS_SCHEMA.fields
                                           + [T.StructField("run_id", T.StringType())]))
            .parquet(ledger_dir).filter(F.col("run_id") == run_id).drop("run_id"))
