"""Jobs behind the page's views: rows, table, charts, heat map and time slider.

Charts and the heat map take ``published``, a folder of published page-load
datasets.  With it they read a few small totals instead of all sightings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.functions import counts
from flocklens.operators import grids, rollups, rows, seasons, table_view
from flocklens.operators.common import materialize
from flocklens.operators.sql import DEFAULT_QUERY, query_sightings
from flocklens.plans import defaults
from flocklens.plans.datasets import dashboard_datasets, dataset
from flocklens.session import publish_dir
from flocklens.sources.sinks import read_delimited, write_delimited, write_parquet
from flocklens.sources.tables import read_sightings


def _s(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sightings(spark, tables_dir)


def count_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four numeric readings of every report's count text."""
    raw = F.col("observation_count")
    return _s(spark, tables_dir).select(
        "obs_id", raw.alias("count_raw"),
        counts.count_int(raw).alias("count_int"), counts.count_double(raw).alias("count_double"),
        counts.weight(raw).alias("weight"), counts.sort_key(raw).alias("sort_key"))


def valid_sightings(spark: SparkSession, tables_dir: str, strict: bool = False,
                    columns=rows.VALID_DEFAULT_COLUMNS) -> DataFrame:
    """Rows usable for maps and charts under the lenient or strict rule."""
    return rows.valid_sightings(_s(spark, tables_dir), columns, strict)


def calendar_month_rows(spark: SparkSession, tables_dir: str, date=None) -> DataFrame:
    """Rows of one calendar month (default: the month of the busiest day)."""
    s = _s(spark, tables_dir)
    return rows.calendar_month_rows(s, date or defaults.busiest_day(s))


def single_day_rows(spark: SparkSession, tables_dir: str, date=None) -> DataFrame:
    """Rows of one day (default: the busiest day)."""
    s = _s(spark, tables_dir)
    return rows.single_day_rows(s, date or defaults.busiest_day(s))


def day_of_month_rows(spark: SparkSession, tables_dir: str, day: int = 15) -> DataFrame:
    """Rows on one day of the month in any month and year."""
    return rows.day_of_month_rows(_s(spark, tables_dir), day)


def species_search(spark: SparkSession, tables_dir: str, text: str = "finch") -> DataFrame:
    """Rows whose species name contains the search text, ignoring case."""
    return rows.species_search(_s(spark, tables_dir), text)


def flag_selection(spark: SparkSession, tables_dir: str, obs_id=None) -> DataFrame:
    """Flags for a chosen report and its species (default: the smallest obs_id)."""
    s = _s(spark, tables_dir)
    return rows.flag_selection(s, obs_id if obs_id is not None else defaults.first_report(s))


def browse_table(spark: SparkSession, tables_dir: str, text: str = "", day: int = 0,
                 sort: str = "date", descending: bool = False, limit: int = 1000) -> DataFrame:
    """The table view's first rows with rank and match count."""
    return table_view.browse_table(_s(spark, tables_dir), text, day, sort, descending, limit)


def observation_report(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Text export of every report, written as delimited text with a header."""
    path = out_dir or publish_dir(spark, "observation_report")
    report = table_view.observation_report(_s(spark, tables_dir))
    write_delimited(report, path)
    return read_delimited(spark, path, report.schema).fillna(
        "", subset=[c for c in report.columns if c != "obs_id"])


def ad_hoc_sql(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_QUERY) -> DataFrame:
    """A user's SQL over the sightings, registered as the view ``sightings``."""
    return query_sightings(_s(spark, tables_dir), sql)


def state_observations(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Mappable rows of one region (default: the busiest region)."""
    s = _s(spark, tables_dir)
    return rows.state_observations(s, state or defaults.busiest_state(s))


def state_date_observations(spark: SparkSession, tables_dir: str, state: str | None = None,
                            month="5", day="all") -> DataFrame:
    """A region's mappable rows by month of file and day of month."""
    s = _s(spark, tables_dir)
    return rows.state_date_observations(s, state or defaults.busiest_state(s), month, day)


def date_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last observation day and the days between."""
    return rollups.date_extent(_s(spark, tables_dir))


def month_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month ticks for the time slider."""
    return rollups.month_ticks(rollups.date_extent(_s(spark, tables_dir)))


def state_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked distinct regions with dated reports."""
    return rollups.state_list(_s(spark, tables_dir))


def ranked_states(spark: SparkSession, tables_dir: str, species: str | None = None,
                  published: str | None = None) -> DataFrame:
    """Regions of each species ranked by birds, with the peak."""
    return rollups.ranked_states(dataset(spark, tables_dir, "species_state_totals", published), species)


def region_top_species(spark: SparkSession, tables_dir: str, state: str | None = None,
                       published: str | None = None) -> DataFrame:
    """Species of each region ranked by birds, with their share of the region."""
    return rollups.region_top_species(dataset(spark, tables_dir, "species_state_totals", published), state)


def species_region_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly birds per species within each region, with the regional peak."""
    return rollups.species_region_seasonality(_s(spark, tables_dir))


def seasonal_series(spark: SparkSession, tables_dir: str, species: str | None = None,
                    published: str | None = None) -> DataFrame:
    """Monthly totals per species with labels and peak."""
    return rollups.seasonal_series(dataset(spark, tables_dir, "species_month_totals", published), species)


def season_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season of each species, region and year, and its move since the year before."""
    return seasons.season_shift(_s(spark, tables_dir))


def state_month_matrix(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """Region-by-month totals with zeros filled."""
    return rollups.state_month_matrix(dataset(spark, tables_dir, "state_month_totals", published))


def heatmap_domain(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """Colour domain of the heat map."""
    return rollups.heatmap_domain(dataset(spark, tables_dir, "state_month_totals", published))


def _state_month(spark: SparkSession, tables_dir: str, published: str | None) -> DataFrame:
    # At most twelve rows per region: materialised once, then read by both
    # the colour domain and the cells.
    totals = dataset(spark, tables_dir, "state_month_totals", published)
    return totals if published else materialize(totals)


def heatmap_scores(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """Log-scale position of each heat-map cell."""
    totals = _state_month(spark, tables_dir, published)
    return rollups.heatmap_scores(rollups.state_month_matrix(totals), totals)


def state_heatmap_wide(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """One row per region with twelve monthly totals and the colour domain."""
    return rollups.state_heatmap_wide(_state_month(spark, tables_dir, published))


def period_species_state_totals(spark: SparkSession, tables_dir: str, date=None,
                                grain: str = "month") -> DataFrame:
    """Birds per species and region within one month or day (default: busiest day's)."""
    s = _s(spark, tables_dir)
    return rollups.period_species_state_totals(s, date or defaults.busiest_day(s), grain)


def period_overview(spark: SparkSession, tables_dir: str, date=None, grain: str = "month",
                    out_dir: str | None = None) -> DataFrame:
    """Everything shown for one slider position, published as three datasets.

    The abundance map, the species-by-region bars and the browse table of
    the period's rows.  Returns one row per dataset: name, path, rows.
    """
    s = _s(spark, tables_dir)
    d = date or defaults.busiest_day(s)
    # The period's rows are a slice of the table: written once, read three times.
    raw = materialize(_period_raw(s, d, grain))
    root = out_dir or publish_dir(spark, "period_overview")
    parts = {
        "abundance_grid": grids.abundance_grid(raw),
        "species_state_bars": rollups.period_species_state_totals(raw, d, grain),
        "browse_table": table_view.browse_table(raw),
    }
    return _publish_parts(spark, root, parts)


def _period_raw(s: DataFrame, d, grain: str) -> DataFrame:
    from flocklens.functions.dates import as_date

    if grain not in ("month", "day"):
        raise ValueError("grain must be 'month' or 'day'")
    day = as_date(d)
    od = F.col("observation_date")
    if grain == "day":
        return s.filter(od == F.lit(day))
    first = day.replace(day=1)
    nxt = (first.replace(year=first.year + 1, month=1) if first.month == 12
           else first.replace(month=first.month + 1))
    return s.filter((od >= F.lit(first)) & (od < F.lit(nxt)))


def species_highlight(spark: SparkSession, tables_dir: str, species: str | None = None,
                      primary_id=None, out_dir: str | None = None, date=None,
                      grain: str = "month") -> DataFrame:
    """Everything shown when a species is picked, published as four datasets.

    Its footprint on the abundance map, its regions ranked, its seasonal
    curve and the flagged rows.  With ``date``, all but the seasonal curve cover
    only that calendar month or day.  Returns one row per dataset.
    """
    s = _s(spark, tables_dir)
    name = species if species is not None else defaults.top_species(s)
    flagged = s if date is None else _period_raw(s, date, grain)
    pid = primary_id if primary_id is not None else defaults.first_report(flagged, name)
    root = out_dir or publish_dir(spark, "species_highlight")
    # The species' rows, written once, feed its footprint, regions and curve.
    picked = materialize(s.filter(F.col("common_name") == F.lit(name)))
    shown = picked if date is None else _period_raw(picked, date, grain)
    parts = {
        "footprint": grids.species_footprint(shown, name, pid),
        "ranked_states": rollups.ranked_states(rollups.species_state_totals(shown), name),
        "seasonal_series": rollups.seasonal_series(rollups.species_month_totals(picked), name),
        "flagged_rows": rows.flag_selection(flagged, pid),
    }
    return _publish_parts(spark, root, parts)


def page_charts(spark: SparkSession, tables_dir: str, published: str | None = None,
                out_dir: str | None = None) -> DataFrame:
    """All charts, the heat map and the regions' densities, drawn from the page-load datasets.

    The datasets are published first unless ``published`` names a folder that
    has them, so sightings are read once for all or not at all.  Returns one
    row per chart: name, path, rows.
    """
    from flocklens.plans import maps

    root = out_dir or publish_dir(spark, "page_charts")
    if not published:
        published = f"{root}/datasets"
        dashboard_datasets(spark, tables_dir, published)
    charts = (ranked_states, region_top_species, seasonal_series, state_heatmap_wide, heatmap_scores,
              maps.region_density, maps.region_month_density, maps.hex_scores)
    return _publish_parts(spark, root, {
        chart.__name__: chart(spark, tables_dir, published=published) for chart in charts})


def _publish_parts(spark: SparkSession, root: str, parts: dict) -> DataFrame:
    """Write independent parts together and summarise them: dataset, path, rows."""
    from concurrent.futures import ThreadPoolExecutor

    def publish(name):
        return name, write_parquet(parts[name], f"{root}/{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        paths = dict(pool.map(publish, list(parts)))
    summary = None
    for name in parts:
        part = spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), F.lit(paths[name]).alias("path"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary
