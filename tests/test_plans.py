"""Physical-plan checks: pushdown, pruning, top-k, no Python on sighting rows, broadcasts."""

from __future__ import annotations

import re
import tempfile

import pytest
from flocklens.operators import grids, nearest, rows, table_view
from flocklens.sources.tables import read_export, read_sightings


def plan(df) -> str:
    """The formatted physical plan, untruncated."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to be sent to every task without a hint."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_date_range_pushed_to_scan(spark, sf001):
    p = plan(rows.calendar_month_rows(read_sightings(spark, sf001), "2024-05-10"))
    assert "PushedFilters" in p and "GreaterThanOrEqual(observation_date" in p
    assert "LessThan(observation_date" in p


def test_grid_reads_only_its_columns(spark, sf001):
    p = plan(grids.density_grid(read_sightings(spark, sf001)))
    schema = [line for line in p.splitlines() if line.startswith("ReadSchema")][0]
    assert "observation_count" in schema and "locality" not in schema and "obs_id" not in schema
    assert "partial_count" in p or "partial_avg" in p


def test_browse_is_top_k(spark, sf001):
    p = plan(table_view.browse_table(read_sightings(spark, sf001)))
    assert "TakeOrderedAndProject" in p


def test_whole_versions_are_shuffled_once(spark, sf001):
    versions = read_sightings(spark, sf001).withColumnRenamed("last_edited_date", "last_edited")
    widths = re.findall(r"\) Exchange\s*\nInput \[(\d+)\]", plan(rows.latest_versions(versions)))
    assert [int(w) > 2 for w in widths].count(True) == 1  # the other one has only ids and edit times


def test_cells_near_a_position_are_shuffled_packed(spark, large_tables):
    # Made-up cells and one made-up position.
    reports = spark.range(100).selectExpr("cast(id * 20000 as int) as x", "cast(id * 20000 as int) as y")
    start = spark.sql("SELECT 1L AS position, 0D AS lng, 0D AS lat, cast(null AS double) AS enough, x, y "
                      "FROM VALUES (2048, 2048), (2047, 2047) AS cells(x, y)")
    p = plan(nearest._descend(start, nearest._cell_tree(reports, 10), 5, 10))
    assert "SortMergeJoin" in p and p.index("Generate") < p.index("Exchange")


def test_rows_of_an_export_file_are_not_gathered(spark, sf001, large_tables):
    folder = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/export"
    read_sightings(spark, sf001).drop("obs_id").limit(50).write.parquet(folder)
    p = plan(read_export(spark, folder))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
