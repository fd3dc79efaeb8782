"""Row selections and exports for the table, period and region views.

All filters here are plain predicates, so Catalyst pushes date-range,
equality and null filters into the Parquet scan and prunes columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.functions import counts
from flocklens.functions.dates import as_date

# Light row form shared by the period, day and search views.
VIEW_COLUMNS = ["obs_id", "common_name", "observation_count", "state", "lng", "lat",
                "observation_date"]


def view_rows(sightings: DataFrame) -> DataFrame:
    """Project sightings to the light row form of the table views."""
    return sightings.select(
        "obs_id", "common_name", "observation_count", "state",
        F.col("longitude").alias("lng"), F.col("latitude").alias("lat"), "observation_date")


def _coord_ok(c: Column, strict: bool) -> Column:
    ok = c.isNotNull()
    if strict:
        ok = ok & ~F.isnan(c) & (c != F.lit(0.0))
    return ok


VALID_DEFAULT_COLUMNS = ("longitude", "latitude", "common_name", "state")
VALID_OUTPUT = ["obs_id", "common_name", "state", "longitude", "latitude",
                "observation_count", "observation_date"]


def valid_sightings(sightings: DataFrame, columns=VALID_DEFAULT_COLUMNS,
                    strict: bool = False) -> DataFrame:
    """Rows usable for maps and charts.

    Lenient: drop rows null in any listed column.  Strict (the browser rule):
    also drop a listed coordinate that is NaN or exactly 0 and a listed text
    column that is empty; text of only spaces is kept.
    """
    types = dict(sightings.dtypes)
    cond = F.lit(True)
    for name in columns:
        c = F.col(name)
        if types[name] in ("double", "float"):
            cond = cond & _coord_ok(c, strict)
        elif types[name] == "string" and strict:
            cond = cond & c.isNotNull() & (c != F.lit(""))
        else:
            cond = cond & c.isNotNull()
    return sightings.filter(cond).select(*VALID_OUTPUT)


def calendar_month_rows(sightings: DataFrame, date) -> DataFrame:
    """Sightings dated in the calendar month (of that year) holding ``date``."""
    d = as_date(date)
    first = d.replace(day=1)
    nxt = (first.replace(year=first.year + 1, month=1) if first.month == 12
           else first.replace(month=first.month + 1))
    od = F.col("observation_date")
    return view_rows(sightings.filter((od >= F.lit(first)) & (od < F.lit(nxt))))


def single_day_rows(sightings: DataFrame, date) -> DataFrame:
    """Sightings dated exactly ``date``."""
    return view_rows(sightings.filter(F.col("observation_date") == F.lit(as_date(date))))


def day_of_month_filter(sightings: DataFrame, day: int) -> DataFrame:
    """Rows on day ``day`` (1-31) of any month and year; 0 keeps every row."""
    day = int(day)
    if not 0 <= day <= 31:
        raise ValueError(f"day of month must be 0-31, got {day}")
    if day == 0:
        return sightings
    return sightings.filter(F.dayofmonth("observation_date") == F.lit(day))


def day_of_month_rows(sightings: DataFrame, day: int = 0) -> DataFrame:
    """The table's day filter in the light row form; null dates never match a day."""
    return view_rows(day_of_month_filter(sightings, day))


def species_search_filter(sightings: DataFrame, text: str = "") -> DataFrame:
    """Rows whose name contains the trimmed, lower-cased text as a literal substring."""
    q = (text or "").strip().lower()
    if not q:
        return sightings
    return sightings.filter(F.lower(F.coalesce(F.col("common_name"), F.lit(""))).contains(F.lit(q)))


def species_search(sightings: DataFrame, text: str = "") -> DataFrame:
    """Search rows in the light row form."""
    return view_rows(species_search_filter(sightings, text))


def flag_selection(sightings: DataFrame, obs_id) -> DataFrame:
    """Flag the chosen report (``is_primary``) and the other reports of its species.

    The chosen id's distinct names are a handful of rows (one per edited
    name of that report); they are written once, broadcast behind a size
    check and matched null-safely, so the sightings are scanned once to find
    them and once to flag.
    """
    from flocklens.operators.common import materialize

    pid = obs_id if isinstance(obs_id, Column) else F.lit(obs_id).cast("long")
    names = materialize(sightings.filter(F.col("obs_id") == pid)
                        .select(F.col("common_name").alias("_sel_name")).distinct()
                        .withColumn("_hit", F.lit(True)))
    flagged = sightings.join(names,
                             F.col("common_name").eqNullSafe(F.col("_sel_name")), "left")
    is_primary = F.coalesce(F.col("obs_id") == pid, F.lit(False))
    return flagged.select(
        "obs_id", "common_name",
        is_primary.alias("is_primary"),
        (~is_primary & F.col("_hit").isNotNull()).alias("is_selected"))


def state_observations(sightings: DataFrame, state: str) -> DataFrame:
    """One region's mappable rows: both coordinates present, light columns."""
    rows = sightings.filter(
        (F.col("state_code") == F.lit("US-" + state))
        & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    return _state_columns(rows)


def _state_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "obs_id", F.col("longitude").alias("lng"), F.col("latitude").alias("lat"),
        "common_name", F.col("observation_date").cast("string").alias("observation_date"),
        counts.count_int("observation_count").alias("observation_count"))


def _int_param(value, what: str):
    if value is None or str(value).strip() == "all":
        return None
    text = str(value).strip()
    try:
        return int(text)
    except ValueError:
        raise ValueError(f"{what} must be 'all' or an integer, got {value!r}") from None


def state_date_observations(sightings: DataFrame, state: str, month="all",
                            day="all") -> DataFrame:
    """A region's mappable rows narrowed by month of file and day of month.

    ``month`` compares with the stored file month, ``day`` with the day of
    the observation date, in any year.  Out-of-range integers match nothing.
    """
    m = _int_param(month, "month")
    d = _int_param(day, "day")
    rows = sightings.filter(
        (F.col("state_code") == F.lit("US-" + state))
        & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    if m is not None:
        rows = rows.filter(F.col("obs_month") == F.lit(m))
    if d is not None:
        rows = rows.filter(F.dayofmonth("observation_date") == F.lit(d))
    return _state_columns(rows)


def latest_rows(versions: DataFrame) -> DataFrame:
    """Each obs_id's row with the latest ``last_edited``.

    Each task passes on one row per report, so a report repeated without end costs
    little.  A version without an edit time counts as the oldest.
    """
    # max_by skips rows whose order is null; a struct never is.
    latest = F.max_by(F.struct(*versions.columns), F.struct("last_edited"))
    return versions.groupBy("obs_id").agg(latest.alias("_row")).select("_row.*")


def latest_versions(versions: DataFrame) -> DataFrame:
    """The rows of :func:`latest_rows`, each with the number of ``versions`` its report has.

    Versions are counted by id and edit time alone.  The counts then travel with the
    rows, which are shuffled once.
    """
    row, edit = F.struct(*versions.columns), F.struct("last_edited")
    rows = versions.select("obs_id", row.alias("_row"), edit.alias("_edit"), F.lit(0).alias("_versions"))
    kinds = dict(rows.dtypes)
    counted = versions.select("obs_id", "last_edited").distinct().select(
        "obs_id", *(F.lit(None).cast(kinds[c]).alias(c) for c in ("_row", "_edit")),
        F.lit(1).alias("_versions"))
    return (rows.unionByName(counted).groupBy("obs_id")
            .agg(F.max_by("_row", "_edit").alias("_row"), F.sum("_versions").alias("versions"))
            .select("_row.*", "versions"))


def observation_records(sightings: DataFrame) -> DataFrame:
    """The fifteen-column record of every report, count kept as raw text, plus obs_id."""
    return sightings.select(
        "obs_id", "common_name", "observation_count", "scientific_name",
        "subspecies_common_name", "subspecies_scientific_name",
        F.lit(None).cast("string").alias("age"), F.lit(None).cast("string").alias("sex"),
        "country", "state", "county", "locality",
        F.col("longitude").alias("lng"), F.col("latitude").alias("lat"),
        "observation_date", "duration_minutes")


# Reference SQL (DuckDB, tables as views under their names) for the tests.
# The jobs' open parameters default to the busiest slice of the data; the
# same choices are written here as subqueries.
BUSIEST_DAY_SQL = """(SELECT observation_date FROM sightings WHERE observation_date IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1)"""
BUSIEST_STATE_SQL = """(SELECT substr(state_code, 4) FROM sightings WHERE starts_with(state_code, 'US-')
  GROUP BY state_code ORDER BY count(*) DESC, state_code LIMIT 1)"""
_VIEW_SELECT = ("SELECT obs_id, common_name, observation_count, state, longitude AS lng, "
                "latitude AS lat, observation_date FROM sightings")
CALENDAR_MONTH_ROWS_SQL = f"""{_VIEW_SELECT}
WHERE observation_date >= date_trunc('month', {BUSIEST_DAY_SQL})
  AND observation_date < date_trunc('month', {BUSIEST_DAY_SQL}) + INTERVAL 1 MONTH
"""
SINGLE_DAY_ROWS_SQL = f"{_VIEW_SELECT} WHERE observation_date = {BUSIEST_DAY_SQL}"
DAY_OF_MONTH_ROWS_SQL = f"{_VIEW_SELECT} WHERE day(observation_date) = 15"
SPECIES_SEARCH_SQL = f"{_VIEW_SELECT} WHERE contains(lower(coalesce(common_name, '')), 'finch')"
VALID_SIGHTINGS_SQL = """
SELECT obs_id, common_name, state, longitude, latitude, observation_count, observation_date
FROM sightings
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND common_name IS NOT NULL AND state IS NOT NULL
"""
_STATE_SELECT = f"""SELECT obs_id, longitude AS lng, latitude AS lat, common_name,
  CAST(observation_date AS VARCHAR) AS observation_date,
  {counts.sql(counts.SQL_COUNT_INT, 'observation_count')}::INTEGER AS observation_count
FROM sightings
WHERE state_code = 'US-' || {BUSIEST_STATE_SQL} AND longitude IS NOT NULL AND latitude IS NOT NULL"""
STATE_OBSERVATIONS_SQL = _STATE_SELECT
STATE_DATE_OBSERVATIONS_SQL = _STATE_SELECT + " AND obs_month = 5"
FLAG_SELECTION_SQL = """
WITH p AS (SELECT min(obs_id) AS pid FROM sightings),
     names AS (SELECT DISTINCT common_name FROM sightings, p WHERE obs_id = pid)
SELECT s.obs_id, s.common_name, coalesce(s.obs_id = p.pid, false) AS is_primary,
       NOT coalesce(s.obs_id = p.pid, false)
       AND EXISTS (SELECT 1 FROM names n WHERE n.common_name IS NOT DISTINCT FROM s.common_name)
       AS is_selected
FROM sightings s, p
"""
OBSERVATION_RECORDS_SQL = """
SELECT obs_id, common_name, observation_count, scientific_name, subspecies_common_name,
       subspecies_scientific_name, NULL::VARCHAR AS age, NULL::VARCHAR AS sex, country, state,
       county, locality, longitude AS lng, latitude AS lat, observation_date, duration_minutes
FROM sightings
"""
