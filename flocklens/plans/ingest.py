"""Ingest jobs: manifest, fetch log, typed standardisation and incremental loads."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.functions import counts
from flocklens.operators import audit
from flocklens.operators.rows import latest_versions, observation_records
from flocklens.operators.sampling import uniform_sample
from flocklens.plans import defaults
from flocklens.session import publish_dir
from flocklens.sources import manifest as mf
from flocklens.sources.listed import path_exists
from flocklens.sources.partitioned import partitioned_source_read as _partitioned_read
from flocklens.sources.sinks import write_parquet
from flocklens.sources.tables import read_export, read_sightings, read_table, table_path
from flocklens.streaming import alerts
from flocklens.streaming.ingest import (RENAMES, ingest_new_files as _ingest, ingested_table,
                                        renamed)
from flocklens.streaming.refresh import refresh

OVERVIEW_ROWS = 100_000

STANDARD_COLUMNS = ["obs_id", "common_name", "scientific_name", "subspecies_common_name",
                    "subspecies_scientific_name", "count_raw", "count_int", "count_double",
                    "country", "state", "state_code", "county", "locality", "lng", "lat",
                    "observation_date", "duration_minutes", "obs_month", "last_edited"]


def manifest_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed manifest: month, region and target file name per URL."""
    return mf.manifest_entries(read_table(spark, tables_dir, "manifest"))


def manifest_selection(spark: SparkSession, tables_dir: str, pattern: str = r"US-.+",
                       start: int = 0, limit: int | None = None) -> DataFrame:
    """The manifest slice a fetch run works on."""
    return mf.manifest_selection(read_table(spark, tables_dir, "manifest"), pattern, start, limit)


def retry_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed URLs whose latest logged attempt failed or was cancelled."""
    return mf.retry_set(read_table(spark, tables_dir, "manifest"),
                        read_table(spark, tables_dir, "fetch_attempts"))


def fetch_run_summary(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    """Per-attempt counts of the fetch log."""
    return mf.fetch_run_summary(read_table(spark, tables_dir, "fetch_attempts"), start)


def standardize(sightings: DataFrame) -> DataFrame:
    """Raw export to the typed table: renamed columns plus integer and double counts."""
    raw = F.col("observation_count")
    out = sightings.select(
        *[F.col(c).alias(RENAMES.get(c, c)) for c in sightings.columns],
        counts.count_int(raw).alias("count_int"), counts.count_double(raw).alias("count_double"))
    return out.select(*STANDARD_COLUMNS)


def standardize_sightings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the typed table partitioned by obs_month and state_code.

    Rows are shuffled on (obs_month, state_code) with a rebalance hint, so
    each partition folder is written by few tasks, and adaptive execution
    splits a busy region-month over several tasks and merges small ones,
    from the shuffle's own statistics in a single pass over the input.
    """
    path = out_dir or publish_dir(spark, "standardize_sightings")
    table = standardize(read_sightings(spark, tables_dir))
    (table.hint("rebalance", "obs_month", "state_code")
     .write.mode("overwrite").partitionBy("obs_month", "state_code").parquet(path))
    return spark.read.parquet(path).select(*STANDARD_COLUMNS)


def raw_export_load(spark: SparkSession, export_path: str,
                    tables_dir: str | None = None) -> DataFrame:
    """Load the portal's own files into the sightings table that every job reads.

    The table goes to ``sightings.parquet`` in ``tables_dir`` (default: a fresh
    published folder), partitioned by obs_month and state_code, so any job runs
    on that folder.  Row ids are fixed there: samples drawn from the table stay
    the same however it is read.  The overview sample is drawn beside it.
    """
    folder = tables_dir or publish_dir(spark, "raw_export_load")
    (read_export(spark, export_path).hint("rebalance", "obs_month", "state_code")
     .write.partitionBy("obs_month", "state_code").parquet(table_path(folder, "sightings")))
    table = read_sightings(spark, folder)
    uniform_sample(table, OVERVIEW_ROWS).write.parquet(table_path(folder, "overview_sample"))
    return renamed(table).select(*[c for c in STANDARD_COLUMNS if c not in (
        "count_int", "count_double", "last_edited")])


def ingest_new_files(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                     checkpoint_dir: str | None = None, max_files_per_batch: int = 64) -> DataFrame:
    """Stream the sightings files into a partitioned table, then return the table.

    The landing folder is the tables folder, restricted to sightings files;
    target and checkpoint default to a fresh run folder in the shared
    location.  Running again with the same folders adds nothing.
    """
    root = publish_dir(spark, "ingest_new_files")
    target = target_dir or f"{root}/table"
    ckpt = checkpoint_dir or f"{root}/checkpoint"
    landing, glob = _landing(spark, tables_dir)
    _ingest(spark, landing, target, ckpt, max_files_per_batch, glob)
    return ingested_table(spark, target)


def current_sightings(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                      max_files_per_batch: int = 64) -> DataFrame:
    """One row per report: its latest version, with the number of versions seen.

    New files are appended to a log of all versions; the current table is then
    written from that log.  Running again with the same ``state_dir`` takes in
    only new files.
    """
    root = state_dir or publish_dir(spark, "current_sightings")
    landing, glob = _landing(spark, tables_dir)
    _ingest(spark, landing, f"{root}/versions", f"{root}/checkpoint", max_files_per_batch, glob,
            partition_by=())
    current = latest_versions(ingested_table(spark, f"{root}/versions"))
    return spark.read.parquet(write_parquet(current, f"{root}/current/run-{uuid.uuid4().hex}"))


def refresh_datasets(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                     max_files_per_batch: int = 64) -> DataFrame:
    """Bring the published grids, totals and species list up to date from new files.

    Returns the rows of these six together.  The overview sample beside them is
    drawn again when there are new files.  Running again with the same
    ``state_dir`` and no new files changes nothing.
    """
    root = state_dir or publish_dir(spark, "refresh_datasets")
    landing, glob = _landing(spark, tables_dir)
    version = refresh(spark, landing, root, max_files_per_batch, glob)
    if not path_exists(spark, f"{version}/overview_sample/_SUCCESS"):
        sample = uniform_sample(read_sightings(spark, tables_dir), OVERVIEW_ROWS)
        write_parquet(observation_records(sample), f"{version}/overview_sample")
    columns = {"species": "string", "state": "string", "month": "int", "lng_bin": "double",
               "lat_bin": "double", "count": "bigint", "avg_flock": "double"}
    parts = []
    for name in ("density_grid", "monthly_density_grid", "species_state_totals",
                 "species_month_totals", "state_month_totals", "species_list"):
        part = spark.read.parquet(f"{version}/{name}").withColumnRenamed("observation_count", "count")
        parts.append(part.select(F.lit(name).alias("dataset"), *(
            (F.col(c) if c in part.columns else F.lit(None)).cast(kind).alias(c)
            for c, kind in columns.items())))
    return reduce(DataFrame.unionByName, parts)


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed and fetched files, and fetched and stored rows, per month and region."""
    return mf.ingest_reconciliation(read_table(spark, tables_dir, "manifest"),
                                    read_table(spark, tables_dir, "fetch_attempts"),
                                    read_sightings(spark, tables_dir))


def sightings_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Defects per state code; rows with any go to a quarantine table, the others to a clean one.

    Both tables, ``table=quarantine`` and ``table=clean``, are written in one pass.
    """
    path = out_dir or publish_dir(spark, "sightings_audit")
    checked = audit.with_defects(read_sightings(spark, tables_dir),
                                 read_table(spark, tables_dir, "regions"))
    table = F.when(F.size("defects") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    write_parquet(checked.withColumn("table", table), path, partition_by=["table"])
    return audit.defect_counts(spark.read.schema(checked.schema).parquet(path))


def partitioned_source_read(spark: SparkSession, tables_dir: str, state: str | None = None,
                            month: int | None = None, local_dir: str | None = None) -> DataFrame:
    """One region's rows from a local partitioned copy, else the full source filtered.

    Default region: the busiest one.
    """
    remote = table_path(tables_dir, "sightings")
    if state is None:
        state = defaults.busiest_state(read_sightings(spark, tables_dir))
    return _partitioned_read(spark, state, month, local_dir, remote)


def _landing(spark: SparkSession, tables_dir: str) -> tuple[str, str | None]:
    """Folder and file name pattern under which the sightings' files arrive."""
    source = table_path(tables_dir, "sightings")
    return (source, None) if _is_dir(spark, source) else (tables_dir, "sightings.parquet")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def rare_species_alerts(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                        start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """One alert per rare species, region and season among reports edited since ``start``.

    Running again with the same ``state_dir`` takes in only new files.
    """
    root = state_dir or publish_dir(spark, "rare_species_alerts")
    landing, glob = _landing(spark, tables_dir)
    history = read_sightings(spark, tables_dir).where(F.col("last_edited_date") < F.lit(start))
    return alerts.rare_species_alerts(spark, landing, history, f"{root}/alerts", f"{root}/checkpoint",
                                      start, file_glob=glob)
