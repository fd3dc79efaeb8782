"""Jobs that keep tables up to date, check them, and derive layers from them."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from flocklens.operators import rows
from flocklens.plans import datasets, ingest, maps
from flocklens.sources.tables import SIGHTINGS_SCHEMA, read_sightings
from tests.conftest import GOLDEN, frames_equal


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _arrive(rows, tables_dir: str) -> None:
    rows.coalesce(2).write.mode("append").parquet(f"{tables_dir}/sightings.parquet")


def test_refreshed_datasets_equal_a_rebuild(spark, odd):
    s = read_sightings(spark, odd)
    tables, state = _folder(), _folder()
    _arrive(s.filter("obs_month <= 4"), tables)
    ingest.refresh_datasets(spark, tables, state, max_files_per_batch=1)
    _arrive(s.filter("obs_month > 4"), tables)
    got = ingest.refresh_datasets(spark, tables, state, max_files_per_batch=1)
    for name in ("density_grid", "monthly_density_grid", "species_state_totals",
                 "species_month_totals", "state_month_totals", "species_list"):
        want = getattr(datasets, name)(spark, odd).withColumnRenamed("observation_count", "count")
        want = want.drop("rank")
        frames_equal(got.filter(F.col("dataset") == name).select(*want.columns), want.toPandas())
    frames_equal(ingest.refresh_datasets(spark, tables, state), got.toPandas())


def test_latest_version_wins_whatever_the_order(spark):
    # Made-up versions of two reports: the newest of the first arrives first and lacks its name.
    def version(obs_id, name, day):
        row = list(GOLDEN[0])
        row[0], row[1], row[-1] = obs_id, name, dt.datetime(2024, 1, day)
        return tuple(row)

    batches = [[version(1, None, 9), version(2, "Wren", 1)], [version(1, "Robin", 3)] * 2,
               [version(1, "Robin", 5)]]
    tables, state = _folder(), _folder()
    for rows in batches:
        _arrive(spark.createDataFrame(rows, SIGHTINGS_SCHEMA), tables)
        got = ingest.current_sightings(spark, tables, state, max_files_per_batch=1)
    found = {r["obs_id"]: (r["common_name"], r["last_edited"].day, r["versions"])
             for r in got.collect()}
    assert found == {1: (None, 9, 3), 2: ("Wren", 1, 1)}
    assert ingest.current_sightings(spark, tables, state).exceptAll(got).count() == 0


def test_reports_without_an_edit_time_are_kept(spark):
    # Made-up versions: the first report never has an edit time, the second has one once.
    versions = spark.createDataFrame(
        [(1, "Robin", None), (2, "Wren", None), (2, "Winter Wren", dt.datetime(2024, 1, 3))],
        "obs_id long, common_name string, last_edited timestamp")
    found = {tuple(r) for r in rows.latest_versions(versions).drop("last_edited").collect()}
    assert found == {(1, "Robin", 1), (2, "Winter Wren", 2)}


def test_map_layers_match_the_single_layer_jobs(spark, sf001):
    layers = maps.map_layers(spark, sf001)
    country = layers.filter("region_id = 'all'")
    for month, single in ((0, maps.national_hex_map(spark, sf001)),
                          (5, maps.monthly_hex_map(spark, sf001, 5))):
        one = country.filter(F.col("month") == month).select(*single.columns)
        frames_equal(one.orderBy("q", "r"), single.orderBy("q", "r").toPandas(), tol=1e-7)
    region = layers.filter("month = 0 AND region_id <> 'all'").select("region_id").first()[0]
    cells = maps.cells_in_region(spark, sf001, region)
    total = layers.filter((F.col("region_id") == region) & (F.col("month") == 0)).agg(
        F.sum("count")).first()[0]
    assert 0 < total <= cells.agg(F.sum("count")).first()[0]
