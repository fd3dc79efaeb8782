"""Square density grids over sighting coordinates.

Cells are keyed by integer indexes ``floor(coord / size)`` computed in
double precision, and centres are derived after the aggregation, so the
group key is two longs.  Every grid is a single hash aggregation with a
map-side partial step: a hot cell or species costs one partial row per
task, not a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.functions import counts

DENSITY_CELL = 0.1
ABUNDANCE_CELL = 0.5


def finite(c: Column) -> Column:
    """Non-null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def mappable(c: Column) -> Column:
    """The browser's rule: non-null, not NaN and not exactly 0."""
    return finite(c) & (c != F.lit(0.0))


def _index(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(float(size)))


def _centre(idx: str, size: float) -> Column:
    return F.col(idx) * F.lit(float(size)) + F.lit(float(size) / 2)


def density_grid(sightings: DataFrame, size: float = DENSITY_CELL,
                 by_month: bool = False) -> DataFrame:
    """Reports and mean flock size per cell.

    Rows need both coordinates non-null and not NaN (zero counts).  With
    ``by_month`` the month of the observation date is a third key and
    undated rows are dropped.
    """
    lng, lat = F.col("longitude"), F.col("latitude")
    rows = sightings.filter(finite(lng) & finite(lat))
    keys = [_index(lng, size).alias("_x"), _index(lat, size).alias("_y")]
    if by_month:
        rows = rows.filter(F.col("observation_date").isNotNull())
        keys.append(F.month("observation_date").cast("int").alias("month"))
    cells = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(counts.count_double("observation_count")).alias("avg_flock"))
    out = [_centre("_x", size).alias("lng_bin"), _centre("_y", size).alias("lat_bin")]
    if by_month:
        out.append("month")
    return cells.select(*out, "count", "avg_flock")


def monthly_density_grid(sightings: DataFrame, size: float = DENSITY_CELL) -> DataFrame:
    """The density grid with month of year as a third key, all years folded."""
    return density_grid(sightings, size, by_month=True)


def cell_sums(sightings: DataFrame, size: float = DENSITY_CELL) -> DataFrame:
    """Reports and summed flock sizes per cell and month (null when undated).

    Sums of several inputs add up, so both density grids can be kept from them.
    """
    lng, lat = F.col("longitude"), F.col("latitude")
    return (sightings.filter(finite(lng) & finite(lat))
            .groupBy(_index(lng, size).alias("_x"), _index(lat, size).alias("_y"),
                     F.month("observation_date").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum(counts.count_double("observation_count")).alias("_flock")))


def grids_from_sums(cells: DataFrame, size: float = DENSITY_CELL) -> tuple[DataFrame, DataFrame]:
    """The density grid and the monthly density grid from :func:`cell_sums`."""
    centre = [_centre("_x", size).alias("lng_bin"), _centre("_y", size).alias("lat_bin")]
    mean = (F.col("_flock") / F.col("count")).alias("avg_flock")
    overall = cells.groupBy("_x", "_y").agg(F.sum("count").alias("count"),
                                            F.sum("_flock").alias("_flock"))
    monthly = cells.filter(F.col("month").isNotNull())
    return overall.select(*centre, "count", mean), monthly.select(*centre, "month", "count", mean)


def month_grid_slice(monthly_grid: DataFrame, month: int) -> DataFrame:
    """One month of year of the monthly grid."""
    m = int(month)
    if not 1 <= m <= 12:
        raise ValueError(f"month must be 1-12, got {month}")
    return monthly_grid.filter(F.col("month") == F.lit(m))


def abundance_grid(sightings: DataFrame, size: float = ABUNDANCE_CELL,
                   primary_id=None) -> DataFrame:
    """Birds per cell: sum of count weights, reports, and birds per report.

    Only strictly mappable coordinates count (not null, NaN or 0).  With
    ``primary_id`` an ``is_primary`` flag marks the cells holding that report.
    """
    lng, lat = F.col("longitude"), F.col("latitude")
    rows = sightings.filter(mappable(lng) & mappable(lat))
    aggs = [F.sum(counts.weight("observation_count")).alias("count"),
            F.count(F.lit(1)).alias("reports")]
    if primary_id is not None:
        pid = primary_id if isinstance(primary_id, Column) else F.lit(primary_id).cast("long")
        aggs.append(F.coalesce(F.bool_or(F.col("obs_id") == pid), F.lit(False)).alias("is_primary"))
    cells = rows.groupBy(_index(lat, size).alias("_y"), _index(lng, size).alias("_x")).agg(*aggs)
    out = [_centre("_y", size).alias("lat_bin"), _centre("_x", size).alias("lng_bin"),
           F.col("count").cast("double").alias("count"), "reports",
           (F.col("count") / F.col("reports")).alias("avg_flock")]
    if primary_id is not None:
        out.append("is_primary")
    return cells.select(*out)


def species_footprint(sightings: DataFrame, species, primary_id=None) -> DataFrame:
    """One species' abundance grid, flagging the cell of the chosen report.

    ``species`` matches ``common_name`` exactly as stored; it may be a
    literal or a Column (such as a scalar subquery).
    """
    name = species if isinstance(species, Column) else F.lit(species)
    rows = sightings.filter(F.col("common_name") == name)
    if primary_id is None:
        return abundance_grid(rows).withColumn("is_primary", F.lit(False))
    return abundance_grid(rows, primary_id=primary_id)


def daily_footprints(sightings: DataFrame, size: float = ABUNDANCE_CELL) -> DataFrame:
    """Birds and reports per named species, day and cell, for :func:`period_footprints`."""
    lng, lat = F.col("longitude"), F.col("latitude")
    rows = sightings.filter(mappable(lng) & mappable(lat) & (F.col("common_name") != "")
                            & F.col("observation_date").isNotNull())
    return rows.groupBy(
        F.col("common_name").alias("species"), F.col("observation_date").alias("period_start"),
        _index(lat, size).alias("_y"), _index(lng, size).alias("_x")).agg(
        F.sum(counts.weight("observation_count")).alias("count"),
        F.count(F.lit(1)).alias("reports"))


def period_footprints(daily: DataFrame, size: float = ABUNDANCE_CELL) -> DataFrame:
    """Abundance cells per species for each day and each calendar month."""
    monthly = (daily.withColumn("period_start", F.trunc("period_start", "month"))
               .groupBy("species", "period_start", "_y", "_x")
               .agg(F.sum("count").alias("count"), F.sum("reports").alias("reports")))
    both = daily.withColumn("grain", F.lit("day")).unionByName(
        monthly.withColumn("grain", F.lit("month")))
    return both.select("species", "grain", "period_start", _centre("_y", size).alias("lat_bin"),
                       _centre("_x", size).alias("lng_bin"), "count", "reports",
                       (F.col("count") / F.col("reports")).alias("avg_flock"))


# Reference SQL (DuckDB, tables as views under their names) for the tests.
PERIOD_FOOTPRINTS_SQL = f"""
SELECT common_name AS species, grain,
       CASE grain WHEN 'day' THEN observation_date
                  ELSE date_trunc('month', observation_date)::DATE END AS period_start,
       floor(latitude / 0.5::DOUBLE) * 0.5::DOUBLE + 0.25::DOUBLE AS lat_bin,
       floor(longitude / 0.5::DOUBLE) * 0.5::DOUBLE + 0.25::DOUBLE AS lng_bin,
       sum({counts.sql(counts.SQL_WEIGHT, 'observation_count')})::DOUBLE AS count,
       count(*)::BIGINT AS reports,
       (sum({counts.sql(counts.SQL_WEIGHT, 'observation_count')}) / count(*))::DOUBLE AS avg_flock
FROM sightings, (VALUES ('day'), ('month')) AS grains(grain)
WHERE common_name <> '' AND observation_date IS NOT NULL
  AND longitude IS NOT NULL AND latitude IS NOT NULL
  AND NOT isnan(longitude) AND NOT isnan(latitude) AND longitude <> 0 AND latitude <> 0
GROUP BY ALL
"""

DENSITY_GRID_SQL = f"""
SELECT floor(longitude / 0.1::DOUBLE) * 0.1::DOUBLE + 0.05::DOUBLE AS lng_bin,
       floor(latitude / 0.1::DOUBLE) * 0.1::DOUBLE + 0.05::DOUBLE AS lat_bin,
       count(*)::BIGINT AS count,
       avg({counts.sql(counts.SQL_COUNT_DOUBLE, 'observation_count')})::DOUBLE AS avg_flock
FROM sightings
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
  AND NOT isnan(longitude) AND NOT isnan(latitude)
GROUP BY floor(longitude / 0.1::DOUBLE), floor(latitude / 0.1::DOUBLE)
"""

MONTHLY_DENSITY_GRID_SQL = f"""
SELECT floor(longitude / 0.1::DOUBLE) * 0.1::DOUBLE + 0.05::DOUBLE AS lng_bin,
       floor(latitude / 0.1::DOUBLE) * 0.1::DOUBLE + 0.05::DOUBLE AS lat_bin,
       month(observation_date)::INTEGER AS month,
       count(*)::BIGINT AS count,
       avg({counts.sql(counts.SQL_COUNT_DOUBLE, 'observation_count')})::DOUBLE AS avg_flock
FROM sightings
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND observation_date IS NOT NULL
  AND NOT isnan(longitude) AND NOT isnan(latitude)
GROUP BY floor(longitude / 0.1::DOUBLE), floor(latitude / 0.1::DOUBLE), month(observation_date)
"""

ABUNDANCE_GRID_SQL = f"""
SELECT floor(latitude / 0.5::DOUBLE) * 0.5::DOUBLE + 0.25::DOUBLE AS lat_bin,
       floor(longitude / 0.5::DOUBLE) * 0.5::DOUBLE + 0.25::DOUBLE AS lng_bin,
       sum({counts.sql(counts.SQL_WEIGHT, 'observation_count')})::DOUBLE AS count,
       count(*)::BIGINT AS reports,
       (sum({counts.sql(counts.SQL_WEIGHT, 'observation_count')}) / count(*))::DOUBLE AS avg_flock
FROM sightings
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
  AND NOT isnan(longitude) AND NOT isnan(latitude) AND longitude <> 0 AND latitude <> 0
GROUP BY floor(latitude / 0.5::DOUBLE), floor(longitude / 0.5::DOUBLE)
"""

MONTH_GRID_SLICE_SQL = f"SELECT * FROM ({MONTHLY_DENSITY_GRID_SQL}) WHERE month = 5"

_TOP_SPECIES_SQL = """(SELECT common_name FROM sightings WHERE common_name IS NOT NULL AND common_name <> ''
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""
SPECIES_FOOTPRINT_SQL = f"""
SELECT floor(latitude / 0.5::DOUBLE) * 0.5::DOUBLE + 0.25::DOUBLE AS lat_bin,
       floor(longitude / 0.5::DOUBLE) * 0.5::DOUBLE + 0.25::DOUBLE AS lng_bin,
       sum({counts.sql(counts.SQL_WEIGHT, 'observation_count')})::DOUBLE AS count,
       count(*)::BIGINT AS reports,
       (sum({counts.sql(counts.SQL_WEIGHT, 'observation_count')}) / count(*))::DOUBLE AS avg_flock,
       false AS is_primary
FROM sightings
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
  AND NOT isnan(longitude) AND NOT isnan(latitude) AND longitude <> 0 AND latitude <> 0
  AND common_name = {_TOP_SPECIES_SQL}
GROUP BY floor(latitude / 0.5::DOUBLE), floor(longitude / 0.5::DOUBLE)
"""
