"""Species, region and seasonal rollups and the heat-map scale.

Totals are sums of ``count_int`` widened to long.  Whole-table statistics
(the heat-map domain) are scalar subqueries: Spark computes them once as a
one-row aggregate and inlines the value, so no row is funnelled through a
single task and no cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flocklens.functions import counts
from flocklens.functions.dates import month_label
from flocklens.operators.common import with_global_rank
from flocklens.operators.rows import calendar_month_rows, single_day_rows

MONTHS = list(range(1, 13))


def _total(col: str = "observation_count") -> Column:
    return F.sum(counts.count_int(col)).cast("long")


def species_state_totals(sightings: DataFrame) -> DataFrame:
    """Birds per (species, state); rows need both keys, names kept as stored."""
    return (sightings.filter(F.col("common_name").isNotNull() & F.col("state").isNotNull())
            .groupBy(F.col("common_name").alias("species"), "state")
            .agg(_total().alias("count")))


def species_month_totals(sightings: DataFrame) -> DataFrame:
    """Birds per (species, month of year); rows need a name and a date."""
    return (sightings.filter(F.col("common_name").isNotNull()
                             & F.col("observation_date").isNotNull())
            .groupBy(F.col("common_name").alias("species"),
                     F.month("observation_date").cast("int").alias("month"))
            .agg(_total().alias("observation_count")))


def state_month_totals(sightings: DataFrame) -> DataFrame:
    """Birds per (state, month of year); unnamed species still count."""
    return (sightings.filter(F.col("state").isNotNull() & F.col("observation_date").isNotNull())
            .groupBy("state", F.month("observation_date").cast("int").alias("month"))
            .agg(_total().alias("observation_count")))


def species_list(sightings: DataFrame) -> DataFrame:
    """Distinct non-null names (empty included), ranked by UTF-8 byte order."""
    names = (sightings.select(F.col("common_name").alias("species"))
             .filter(F.col("species").isNotNull()).distinct())
    return with_global_rank(names, [F.col("species")]).select(
        "species", F.col("rank").cast("int"))


def bird_sums(sightings: DataFrame) -> DataFrame:
    """Birds per name, state and month of year, nulls kept as groups of their own.

    Sums of several inputs add up, so all totals can be kept from them.
    """
    return (sightings.groupBy("common_name", "state",
                              F.month("observation_date").cast("int").alias("month"))
            .agg(_total().alias("birds")))


def totals_from_sums(sums: DataFrame) -> dict[str, DataFrame]:
    """The three totals and the species list from :func:`bird_sums`, by name."""
    named = sums.withColumnRenamed("common_name", "species")

    def total(keys: list[str], name: str) -> DataFrame:
        return named.dropna(subset=keys).groupBy(*keys).agg(F.sum("birds").alias(name))

    return {"species_state_totals": total(["species", "state"], "count"),
            "species_month_totals": total(["species", "month"], "observation_count"),
            "state_month_totals": total(["state", "month"], "observation_count"),
            "species_list": species_list(sums)}


def state_list(sightings: DataFrame) -> DataFrame:
    """Distinct non-null states having dated reports, ranked by byte order."""
    states = (sightings.filter(F.col("observation_date").isNotNull()
                               & F.col("state").isNotNull())
              .select("state").distinct())
    return with_global_rank(states, [F.col("state")]).select("state", F.col("rank").cast("int"))


def date_extent(sightings: DataFrame) -> DataFrame:
    """First and last observation day and the days between (not inclusive)."""
    ext = sightings.agg(F.min("observation_date").alias("start_day"),
                        F.max("observation_date").alias("end_day"))
    return ext.select("start_day", "end_day",
                      F.datediff("end_day", "start_day").cast("int").alias("total_days"))


def ranked_states(species_state: DataFrame, species: str | None = None) -> DataFrame:
    """Each species' states by total descending (ties by state), with its peak.

    The window is partitioned by species over aggregated rows, so a
    partition holds at most one row per state.
    """
    rows = species_state
    if species is not None:
        rows = rows.filter(F.col("species") == F.lit(species))
    w = Window.partitionBy("species")
    return rows.select(
        "species", "state", "count",
        F.row_number().over(w.orderBy(F.col("count").desc(), F.col("state").asc()))
        .cast("int").alias("rank"),
        F.max("count").over(w).alias("peak"))


def seasonal_series(species_month: DataFrame, species: str | None = None) -> DataFrame:
    """A species' monthly totals with month labels and its peak; gaps stay gaps."""
    rows = species_month
    if species is not None:
        rows = rows.filter(F.col("species") == F.lit(species))
    return rows.select(
        "species", "month", month_label("month").alias("label"), "observation_count",
        F.max("observation_count").over(Window.partitionBy("species")).alias("peak"))


def state_month_matrix(state_month: DataFrame) -> DataFrame:
    """Every state crossed with months 1-12, absent cells 0.

    Each state's (at most twelve) totals are gathered into a map in one
    keyed aggregation and the twelve months are generated from it, so no
    join is needed.
    """
    per_state = state_month.groupBy("state").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "observation_count"))).alias("_m"))
    return per_state.select(
        "state", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"), "_m").select(
        "state", F.col("month").cast("int"),
        F.coalesce(F.element_at("_m", F.col("month")), F.lit(0)).cast("long")
        .alias("observation_count"))


def _domain_columns(state_month: DataFrame) -> tuple[Column, Column]:
    """The heat-map domain (lo, hi) as literals from one aggregate row.

    State-month totals hold at most twelve rows per state, so this is a
    small scan; the values are fetched once and inlined.
    """
    c = F.col("observation_count")
    row = state_month.agg(F.min(F.when(c > 0, c)).alias("lo"), F.max(c).alias("hi")).first()
    lo = 1 if row["lo"] is None else int(row["lo"])
    hi = 1 if row["hi"] is None or row["hi"] == 0 else int(row["hi"])
    return F.lit(lo).cast("long"), F.lit(hi).cast("long")


def heatmap_domain(state_month: DataFrame) -> DataFrame:
    """Smallest positive total, largest total (1 if none or 0), geometric mean."""
    c = F.col("observation_count")
    agg = state_month.agg(F.min(F.when(c > 0, c)).alias("lo"), F.max(c).alias("hi"))
    lo = F.coalesce(F.col("lo"), F.lit(1)).cast("long")
    hi = F.when(F.col("hi").isNull() | (F.col("hi") == 0), F.lit(1)).otherwise(F.col("hi")).cast("long")
    return agg.select(lo.alias("lo"), hi.alias("hi")).select(
        "lo", "hi", F.exp((F.ln("lo") + F.ln("hi")) / 2).alias("mid"))


def heatmap_scores(matrix: DataFrame, state_month: DataFrame) -> DataFrame:
    """Each matrix cell's position on the log colour scale (null for zero cells)."""
    lo, hi = _domain_columns(state_month)
    c = F.col("observation_count")
    score = (F.when(c == 0, F.lit(None).cast("double"))
             .when(lo == hi, F.lit(0.5))
             .otherwise((F.ln(c) - F.ln(lo)) / (F.ln(hi) - F.ln(lo))))
    return matrix.select("state", "month", "observation_count", score.alias("score"))


def state_heatmap_wide(state_month: DataFrame) -> DataFrame:
    """One row per state with twelve monthly totals (zeros filled) and the domain."""
    wide = (state_month.groupBy("state").pivot("month", MONTHS)
            .agg(F.first("observation_count")))
    lo, hi = _domain_columns(state_month)
    months = [F.coalesce(F.col(str(m)), F.lit(0)).cast("long").alias(f"m{m}") for m in MONTHS]
    return wide.select("state", *months, lo.alias("lo"), hi.alias("hi"),
                       F.exp((F.ln(lo) + F.ln(hi)) / 2).alias("mid"))


def period_species_state_totals(sightings: DataFrame, date, grain: str = "month") -> DataFrame:
    """Birds (count weights) per (species, state) within one calendar month or day."""
    if grain == "month":
        rows = calendar_month_rows(sightings, date)
    elif grain == "day":
        rows = single_day_rows(sightings, date)
    else:
        raise ValueError("grain must be 'month' or 'day'")
    name, state = F.col("common_name"), F.col("state")
    return (rows.filter(name.isNotNull() & (name != "") & state.isNotNull() & (state != ""))
            .groupBy(name.alias("species"), "state")
            .agg(F.sum(counts.weight("observation_count")).cast("double").alias("count")))


def month_ticks(extent: DataFrame) -> DataFrame:
    """First days of months inside the date range, with offset, percentage and label.

    Ticks run from the month after the start's month to the end; only those
    with 2 < pct < 98 are kept, and a zero-length range has none.
    """
    first = F.add_months(F.trunc("start_day", "month"), 1)
    ticks = F.when(first <= F.col("end_day"),
                   F.sequence(first, F.col("end_day"), F.expr("INTERVAL 1 MONTH")))
    rows = (extent.filter(F.col("total_days").isNotNull() & (F.col("total_days") > 0))
            .select("start_day", "total_days", F.explode(ticks).alias("tick_date")))
    offset = F.datediff("tick_date", "start_day")
    pct = offset / F.col("total_days") * F.lit(100.0)
    return (rows.select("tick_date", offset.cast("int").alias("day_offset"),
                        pct.cast("double").alias("pct"),
                        F.date_format("tick_date", "MMM").alias("label"))
            .filter((F.col("pct") > 2) & (F.col("pct") < 98)))


# Reference SQL (DuckDB, tables as views under their names) for the tests.
_CI = counts.sql(counts.SQL_COUNT_INT, "observation_count")
SPECIES_STATE_TOTALS_SQL = f"""
SELECT common_name AS species, state, sum({_CI})::BIGINT AS count
FROM sightings WHERE common_name IS NOT NULL AND state IS NOT NULL
GROUP BY 1, 2
"""
SPECIES_MONTH_TOTALS_SQL = f"""
SELECT common_name AS species, month(observation_date)::INTEGER AS month,
       sum({_CI})::BIGINT AS observation_count
FROM sightings WHERE common_name IS NOT NULL AND observation_date IS NOT NULL
GROUP BY 1, 2
"""
STATE_MONTH_TOTALS_SQL = f"""
SELECT state, month(observation_date)::INTEGER AS month, sum({_CI})::BIGINT AS observation_count
FROM sightings WHERE state IS NOT NULL AND observation_date IS NOT NULL
GROUP BY 1, 2
"""
SPECIES_LIST_SQL = """
SELECT species, (row_number() OVER (ORDER BY encode(species)))::INTEGER AS rank
FROM (SELECT DISTINCT common_name AS species FROM sightings WHERE common_name IS NOT NULL)
"""
STATE_LIST_SQL = """
SELECT state, (row_number() OVER (ORDER BY encode(state)))::INTEGER AS rank
FROM (SELECT DISTINCT state FROM sightings
      WHERE state IS NOT NULL AND observation_date IS NOT NULL)
"""
DATE_EXTENT_SQL = """
SELECT min(observation_date) AS start_day, max(observation_date) AS end_day,
       (max(observation_date) - min(observation_date))::INTEGER AS total_days
FROM sightings
"""
RANKED_STATES_SQL = f"""
WITH t AS ({SPECIES_STATE_TOTALS_SQL})
SELECT species, state, count,
       (row_number() OVER (PARTITION BY species ORDER BY count DESC, encode(state)))::INTEGER AS rank,
       max(count) OVER (PARTITION BY species) AS peak
FROM t
"""
SEASONAL_SERIES_SQL = f"""
WITH t AS ({SPECIES_MONTH_TOTALS_SQL})
SELECT species, month, strftime(make_date(2000, month, 1), '%b') AS label, observation_count,
       max(observation_count) OVER (PARTITION BY species) AS peak
FROM t
"""
STATE_MONTH_MATRIX_SQL = f"""
WITH t AS ({STATE_MONTH_TOTALS_SQL}),
     s AS (SELECT DISTINCT state FROM t),
     m AS (SELECT range::INTEGER AS month FROM range(1, 13))
SELECT s.state, m.month, coalesce(t.observation_count, 0)::BIGINT AS observation_count
FROM s CROSS JOIN m LEFT JOIN t ON t.state = s.state AND t.month = m.month
"""
HEATMAP_DOMAIN_SQL = f"""
WITH t AS ({STATE_MONTH_TOTALS_SQL}),
     d AS (SELECT coalesce(min(CASE WHEN observation_count > 0 THEN observation_count END), 1)::BIGINT AS lo,
                  CASE WHEN max(observation_count) IS NULL OR max(observation_count) = 0 THEN 1
                       ELSE max(observation_count) END::BIGINT AS hi FROM t)
SELECT lo, hi, exp((ln(lo) + ln(hi)) / 2) AS mid FROM d
"""
HEATMAP_SCORES_SQL = f"""
WITH mx AS ({STATE_MONTH_MATRIX_SQL}), dom AS ({HEATMAP_DOMAIN_SQL})
SELECT state, month, observation_count,
       CASE WHEN observation_count = 0 THEN NULL WHEN lo = hi THEN 0.5
            ELSE (ln(observation_count) - ln(lo)) / (ln(hi) - ln(lo)) END AS score
FROM mx, dom
"""
STATE_HEATMAP_WIDE_SQL = f"""
WITH mx AS ({STATE_MONTH_MATRIX_SQL}), dom AS ({HEATMAP_DOMAIN_SQL})
SELECT state,
""" + ",\n".join(
    f"  sum(CASE WHEN month = {m} THEN observation_count ELSE 0 END)::BIGINT AS m{m}" for m in MONTHS
) + """,
  any_value(lo) AS lo, any_value(hi) AS hi, any_value(mid) AS mid
FROM mx, dom GROUP BY state
"""

PERIOD_SPECIES_STATE_TOTALS_SQL = f"""
SELECT common_name AS species, state,
       sum({counts.sql(counts.SQL_WEIGHT, 'observation_count')})::DOUBLE AS count
FROM sightings
WHERE observation_date >= date_trunc('month', (SELECT observation_date FROM sightings
        WHERE observation_date IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1))
  AND observation_date < date_trunc('month', (SELECT observation_date FROM sightings
        WHERE observation_date IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 DESC LIMIT 1))
        + INTERVAL 1 MONTH
  AND common_name IS NOT NULL AND common_name <> '' AND state IS NOT NULL AND state <> ''
GROUP BY 1, 2
"""
MONTH_TICKS_SQL = f"""
WITH e AS ({DATE_EXTENT_SQL}),
     t AS (SELECT start_day, total_days,
                  unnest(generate_series(date_trunc('month', start_day) + INTERVAL 1 MONTH,
                                         end_day::TIMESTAMP, INTERVAL 1 MONTH)) AS tick
           FROM e WHERE total_days > 0)
SELECT tick::DATE AS tick_date, (tick::DATE - start_day)::INTEGER AS day_offset,
       (tick::DATE - start_day) / total_days * 100.0 AS pct, strftime(tick, '%b') AS label
FROM t
WHERE (tick::DATE - start_day) / total_days * 100.0 > 2
  AND (tick::DATE - start_day) / total_days * 100.0 < 98
"""


def region_top_species(species_state: DataFrame, state: str | None = None) -> DataFrame:
    """Each region's species ranked by total birds, with each species' share.

    The region panel's counterpart of ``ranked_states``: rank 1 is the
    region's largest total (ties by species name), ``share`` is the species'
    total over the region's total.  The window is partitioned by region over
    aggregated rows, so a partition holds one row per species seen there.
    """
    rows = species_state
    if state is not None:
        rows = rows.filter(F.col("state") == F.lit(state))
    w = Window.partitionBy("state")
    total = F.sum("count").over(w)
    return rows.select(
        "state", "species", "count",
        F.row_number().over(w.orderBy(F.col("count").desc(), F.col("species").asc()))
        .cast("int").alias("rank"),
        F.try_divide(F.col("count").cast("double"), total.cast("double")).alias("share"))


REGION_TOP_SPECIES_SQL = f"""
WITH t AS ({SPECIES_STATE_TOTALS_SQL})
SELECT state, species, count,
       (row_number() OVER (PARTITION BY state ORDER BY count DESC, encode(species)))::INTEGER AS rank,
       CASE WHEN sum(count) OVER (PARTITION BY state) = 0 THEN NULL
            ELSE count::DOUBLE / (sum(count) OVER (PARTITION BY state))::DOUBLE END AS share
FROM t
"""


def species_region_seasonality(sightings: DataFrame) -> DataFrame:
    """Birds per (species, region, month of year), with the species' regional peak.

    The seasonal line chart narrowed to one region.  Rows need a name, a
    region and a date; months without reports get no row.  One keyed
    aggregation (partial on the map side), then a window per (species,
    region) over at most twelve rows.
    """
    name, state, date = F.col("common_name"), F.col("state"), F.col("observation_date")
    totals = (sightings.filter(name.isNotNull() & state.isNotNull() & date.isNotNull())
              .groupBy(name.alias("species"), "state", F.month(date).cast("int").alias("month"))
              .agg(_total().alias("observation_count")))
    return totals.select(
        "species", "state", "month", "observation_count",
        F.max("observation_count").over(Window.partitionBy("species", "state")).alias("peak"))


SPECIES_REGION_SEASONALITY_SQL = f"""
WITH t AS (
  SELECT common_name AS species, state, month(observation_date)::INTEGER AS month,
         sum({_CI})::BIGINT AS observation_count
  FROM sightings
  WHERE common_name IS NOT NULL AND state IS NOT NULL AND observation_date IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT species, state, month, observation_count,
       max(observation_count) OVER (PARTITION BY species, state) AS peak
FROM t
"""
