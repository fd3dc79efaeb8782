"""Row filters, the table view and exports on hand-made golden rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flocklens.operators import grids, rollups, rows, table_view


def ids(df):
    return sorted(r["obs_id"] for r in df.select("obs_id").collect())


def test_density_grid_golden(golden):
    got = {(round(r["lng_bin"], 2), round(r["lat_bin"], 2)): (r["count"], r["avg_flock"])
           for r in grids.density_grid(golden).collect()}
    assert got[(-73.95, 40.75)] == (4, 1.5)
    assert got[(-118.25, 0.05)] == (1, 1.0)
    assert got[(-118.25, 34.05)] == (2, 5.0)
    assert len(got) == 3


def test_abundance_grid_golden(golden):
    got = {(round(r["lng_bin"], 2), round(r["lat_bin"], 2)): (r["count"], r["avg_flock"])
           for r in grids.abundance_grid(golden).collect()}
    assert got == {(-73.75, 40.75): (7.0, 1.75), (-118.25, 34.25): (10.0, 5.0)}


def test_rollups_golden(golden):
    sst = {(r["species"], r["state"]): r["count"]
           for r in rollups.species_state_totals(golden).collect()}
    assert sst == {("American Robin", "New York"): 5, ("Cooper's Hawk", "New York"): 1,
                   ("Cooper's Hawk", "California"): 2, ("Red-tailed Hawk", "California"): 1}
    smt = {(r["species"], r["month"]): r["observation_count"]
           for r in rollups.species_month_totals(golden).collect()}
    assert smt == {("American Robin", 5): 5, ("Cooper's Hawk", 2): 2, ("Cooper's Hawk", 6): 1,
                   ("", 1): 3}
    stm = {(r["state"], r["month"]): r["observation_count"]
           for r in rollups.state_month_totals(golden).collect()}
    assert stm == {("New York", 5): 5, ("New York", 6): 1, ("California", 2): 2,
                   ("California", 12): 7}
    names = [r["species"] for r in rollups.species_list(golden).orderBy("rank").collect()]
    assert names == ["", "American Robin", "Cooper's Hawk", "Red-tailed Hawk"]
    ext = rollups.date_extent(golden).first()
    assert (ext["start_day"], ext["end_day"], ext["total_days"]) == (
        dt.date(2023, 5, 15), dt.date(2024, 12, 31), 596)
    matrix = rollups.state_month_matrix(rollups.state_month_totals(golden))
    assert matrix.count() == 24 and matrix.filter("observation_count = 0").count() == 20


def test_period_bars_weight_zero_as_one(golden):
    got = rollups.period_species_state_totals(golden, "2024-05-20", "month").collect()
    assert [(r["species"], r["state"], r["count"]) for r in got] == [
        ("American Robin", "New York", 5.0)]


def test_filters_golden(golden):
    assert ids(rows.state_date_observations(golden, "NY", "5", "15")) == [1, 2]
    assert ids(rows.calendar_month_rows(golden, "2024-05-02")) == [1, 3]
    assert ids(rows.single_day_rows(golden, dt.date(2024, 5, 15))) == [1]
    assert ids(rows.day_of_month_rows(golden, 1)) == [4, 8]
    assert ids(rows.day_of_month_rows(golden, 0)) == list(range(1, 9))
    assert ids(rows.species_search(golden, " HAWK ")) == [4, 5, 6]
    assert ids(rows.species_search(golden, "  ")) == list(range(1, 9))
    assert ids(rows.state_observations(golden, "CA")) == [6, 7, 8]
    assert ids(rows.state_observations(golden, "ca")) == []


def test_valid_sightings_rules(golden):
    assert ids(rows.valid_sightings(golden)) == [1, 2, 3, 4, 6]
    assert ids(rows.valid_sightings(golden, strict=True)) == [1, 2, 3, 4]


def test_state_observation_columns(golden):
    r = rows.state_observations(golden, "NY").filter("obs_id = 2").first()
    assert r["observation_date"] == "2023-05-15" and r["observation_count"] == 1


def test_browse_count_descending(golden):
    got = table_view.browse_table(golden, sort="count", descending=True).collect()
    assert [r["obs_id"] for r in got] == [7, 1, 8, 5, 6, 2, 3, 4]
    assert [r["rank"] for r in got] == list(range(1, 9))
    assert {r["matches"] for r in got} == {8}


def test_browse_date_nulls_first_and_limit(golden):
    got = table_view.browse_table(golden, limit=3).collect()
    assert [r["obs_id"] for r in got] == [6, 2, 8]
    assert got[0]["matches"] == 8
    desc = table_view.browse_table(golden, descending=True).collect()
    assert desc[-1]["obs_id"] == 6


def test_flag_selection(golden):
    got = {r["obs_id"]: (r["is_primary"], r["is_selected"])
           for r in rows.flag_selection(golden, 4).collect()}
    assert got[4] == (True, False) and got[5] == (False, True) and got[1] == (False, False)
    none = rows.flag_selection(golden, 999).filter("is_primary or is_selected").count()
    assert none == 0
    nulls = {r["obs_id"]: r["is_selected"] for r in rows.flag_selection(golden, 7).collect()}
    assert nulls[7] is False and sum(nulls.values()) == 0


def test_flag_selection_edited_names(spark, golden):
    edited = golden.unionByName(golden.filter("obs_id = 1").withColumn(
        "common_name", F.lit("Red-tailed Hawk")))
    got = {r["obs_id"] for r in rows.flag_selection(edited, 1).filter("is_selected").collect()}
    assert got == {2, 3, 6}


def test_observation_report_text(golden):
    got = {r["obs_id"]: r for r in table_view.observation_report(golden).collect()}
    assert got[1]["date"] == "May 15, 2024"
    assert got[1]["latitude"] == "40.7800" and got[1]["longitude"] == "-73.9700"
    assert got[5]["longitude"] == "" and got[6]["date"] == ""
    assert got[4]["observation_count"] == "" and got[1]["duration_minutes"] == ""


def test_records_keep_raw_count(golden):
    recs = rows.observation_records(golden)
    assert recs.columns[:3] == ["obs_id", "common_name", "observation_count"]
    assert recs.filter("obs_id = 6").first()["observation_count"] == "many"
    assert recs.filter("age is not null or sex is not null").count() == 0


def test_species_footprint_flags_primary_cell(golden):
    got = {(round(r["lng_bin"], 2), round(r["lat_bin"], 2)): r["is_primary"]
           for r in grids.species_footprint(golden, "American Robin", 1).collect()}
    assert got == {(-73.75, 40.75): True}
    none = grids.species_footprint(golden, "American Robin").filter("is_primary").count()
    assert none == 0
    hidden = grids.species_footprint(golden, "Cooper's Hawk", 5).filter("is_primary").count()
    assert hidden == 0
