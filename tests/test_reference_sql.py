"""Operators against their DuckDB reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from flocklens.functions import counts
from flocklens.operators import grids, hexmap, rollups, rows, seasons, sql
from flocklens.plans import ingest, maps, views
from flocklens.sources import manifest
from flocklens.sources.tables import read_sightings
from tests.conftest import duck, frames_equal


def _s(spark, d):
    return read_sightings(spark, d)

JOBS = {
    "count_rules": (views.count_rules, counts.COUNT_RULES_SQL),
    "valid_sightings": (views.valid_sightings, rows.VALID_SIGHTINGS_SQL),
    "calendar_month_rows": (views.calendar_month_rows, rows.CALENDAR_MONTH_ROWS_SQL),
    "single_day_rows": (views.single_day_rows, rows.SINGLE_DAY_ROWS_SQL),
    "day_of_month_rows": (views.day_of_month_rows, rows.DAY_OF_MONTH_ROWS_SQL),
    "species_search": (views.species_search, rows.SPECIES_SEARCH_SQL),
    "state_observations": (views.state_observations, rows.STATE_OBSERVATIONS_SQL),
    "state_date_observations": (views.state_date_observations, rows.STATE_DATE_OBSERVATIONS_SQL),
    "flag_selection": (views.flag_selection, rows.FLAG_SELECTION_SQL),
    "ad_hoc_sql": (views.ad_hoc_sql, sql.AD_HOC_SQL_SQL),
    "month_grid_slice": (maps.month_grid_slice, grids.MONTH_GRID_SLICE_SQL),
    "species_footprint": (maps.species_footprint, grids.SPECIES_FOOTPRINT_SQL),
    "period_species_state_totals": (views.period_species_state_totals,
                                    rollups.PERIOD_SPECIES_STATE_TOTALS_SQL),
    "month_ticks": (views.month_ticks, rollups.MONTH_TICKS_SQL),
    "project_points": (maps.project_points, hexmap.PROJECT_POINTS_SQL),
    "hex_cells": (maps.hex_cells, hexmap.HEX_CELLS_SQL),
    "hex_density": (maps.hex_density, hexmap.HEX_DENSITY_SQL),
    "hex_scores": (maps.hex_scores, hexmap.HEX_SCORES_SQL),
    "hex_outlines": (maps.hex_outlines, hexmap.HEX_OUTLINES_SQL),
    "season_shift": (views.season_shift, seasons.SEASON_SHIFT_SQL),
    "period_footprints": (maps.period_footprints, grids.PERIOD_FOOTPRINTS_SQL),
    "ingest_reconciliation": (ingest.ingest_reconciliation, manifest.INGEST_RECONCILIATION_SQL),
    "national_hex_map": (maps.national_hex_map, hexmap.NATIONAL_HEX_MAP_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    job, query = JOBS[name]
    frames_equal(job(spark, tables), duck(tables).sql(query).df())
