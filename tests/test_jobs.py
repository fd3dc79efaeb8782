"""Composite jobs: published datasets, exports and round trips."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from flocklens.operators import grids, rollups, table_view
from flocklens.plans import datasets, ingest, maps, views
from flocklens.sources import sinks
from flocklens.sources.tables import read_sightings
from tests.conftest import duck, frames_equal


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


def test_dashboard_datasets_match_single_jobs(spark, odd):
    out = _out()
    summary = {r["dataset"]: r for r in datasets.dashboard_datasets(spark, odd, out_dir=out,
                                                                   sample_rows=500).collect()}
    assert set(summary) == {"density_grid", "monthly_density_grid", "species_state_totals",
                            "species_month_totals", "state_month_totals", "species_list",
                            "overview_sample"}
    s = read_sightings(spark, odd)
    frames_equal(spark.read.parquet(f"{out}/species_state_totals"),
                 rollups.species_state_totals(s).toPandas())
    frames_equal(spark.read.parquet(f"{out}/species_month_totals"),
                 rollups.species_month_totals(s).toPandas())
    frames_equal(spark.read.parquet(f"{out}/state_month_totals"),
                 rollups.state_month_totals(s).toPandas())
    frames_equal(spark.read.parquet(f"{out}/density_grid"), grids.density_grid(s).toPandas())
    frames_equal(spark.read.parquet(f"{out}/monthly_density_grid"),
                 grids.monthly_density_grid(s).toPandas())
    assert summary["overview_sample"]["rows"] == 500


def test_monthly_grid_written_in_order(spark, odd):
    out = _out()
    datasets.monthly_density_grid(spark, odd, out_dir=out)
    files = sorted(glob.glob(f"{out}/part-*.parquet"))
    import pandas as pd
    pdf = pd.concat([pd.read_parquet(f) for f in files])
    keys = list(zip(pdf["month"], pdf["lat_bin"], pdf["lng_bin"]))
    assert keys == sorted(keys)


def test_observation_report_csv_round_trip(spark, odd):
    got = views.observation_report(spark, odd, out_dir=_out())
    frames_equal(got, table_view.observation_report(read_sightings(spark, odd)).toPandas())


def test_period_and_highlight_bundles(spark, odd):
    p = {r["dataset"]: r["rows"] for r in views.period_overview(spark, odd, out_dir=_out()).collect()}
    assert set(p) == {"abundance_grid", "species_state_bars", "browse_table"}
    assert 0 < p["browse_table"] <= 1000
    h = {r["dataset"]: r["rows"] for r in views.species_highlight(spark, odd, out_dir=_out()).collect()}
    assert set(h) == {"footprint", "ranked_states", "seasonal_series", "flagged_rows"}
    assert h["flagged_rows"] == read_sightings(spark, odd).count()


def test_highlight_follows_the_period(spark, golden, monkeypatch):
    monkeypatch.setattr(views, "read_sightings", lambda *_: golden)
    out = _out()
    views.species_highlight(spark, "", "American Robin", 1, out, date="2024-05-15")
    cells = spark.read.parquet(f"{out}/footprint").collect()
    assert [(r["count"], r["reports"], r["is_primary"]) for r in cells] == [(5.0, 2, True)]
    months = spark.read.parquet(f"{out}/seasonal_series").collect()
    assert len(months) == 1 and spark.read.parquet(f"{out}/flagged_rows").count() == 2


def test_standardize_partitions(spark, odd):
    out = _out()
    table = ingest.standardize_sightings(spark, odd, out_dir=out)
    assert table.count() == read_sightings(spark, odd).count()
    assert any(d.startswith("obs_month=") for d in os.listdir(out))
    sub = os.listdir(os.path.join(out, sorted(d for d in os.listdir(out) if d.startswith("obs_month="))[0]))
    assert any(d.startswith("state_code=") for d in sub)


def test_charts_from_published_datasets_read_no_sightings(spark, odd):
    out = _out()
    made = {r["dataset"]: r["path"] for r in views.page_charts(spark, odd, out_dir=out).collect()}
    without = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("regions", "map_zones"):
        os.symlink(os.path.join(odd, f"{name}.parquet"), os.path.join(without, f"{name}.parquet"))
    again = views.page_charts(spark, without, published=f"{out}/datasets", out_dir=_out()).collect()
    assert {r["dataset"] for r in again} == set(made) and len(made) == 8
    for r in again:
        job = getattr(views, r["dataset"], None) or getattr(maps, r["dataset"])
        want = job(spark, odd).toPandas()
        assert len(want)
        frames_equal(spark.read.parquet(r["path"]), want)
        frames_equal(spark.read.parquet(made[r["dataset"]]), want)
    frames_equal(maps.monthly_hex_map(spark, without, 6, published=f"{out}/datasets"),
                 maps.monthly_hex_map(spark, odd, 6).toPandas())


def test_period_overview_covers_its_month(spark, odd):
    made = {r["dataset"]: r["path"] for r in views.period_overview(
        spark, odd, date="2023-05-17", out_dir=_out()).collect()}
    con = duck(odd)
    con.execute(f"""CREATE OR REPLACE VIEW sightings AS SELECT * FROM '{odd}/sightings.parquet'
                    WHERE observation_date BETWEEN DATE '2023-05-01' AND DATE '2023-05-31'""")
    frames_equal(spark.read.parquet(made["abundance_grid"]), con.sql(grids.ABUNDANCE_GRID_SQL).df())
    frames_equal(spark.read.parquet(made["species_state_bars"]),
                 con.sql(rollups.PERIOD_SPECIES_STATE_TOTALS_SQL).df())
    matches = con.execute("SELECT count(*) FROM sightings").fetchone()[0]
    shown = spark.read.parquet(made["browse_table"]).toPandas()
    assert len(shown) == min(1000, matches)


def test_text_export_limits_the_rows_of_a_file(spark, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_TEXT_FILE", 10)
    out = sinks.write_delimited(spark.range(0, 95, 1, 1), _out())
    assert len(glob.glob(f"{out}/part-*.csv")) == 10
    assert sinks.read_delimited(spark, out, "id long").count() == 95
