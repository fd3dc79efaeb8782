"""The ingest manifest and its append-only fetch log.

The manifest lists source files in order; the fetch log records one row
per (url, attempt).  Progress is derived from the log, never from a cursor,
so a stopped or failed run restarts exactly where the log says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.operators.common import with_global_rank


def read_manifest_json(spark, path: str) -> DataFrame:
    """A manifest file holding one JSON list of URLs, as (position, url) rows.

    Each file is one list; its entries keep their list order as position.
    The list is split into rows by ``posexplode`` inside Spark.
    """
    text = spark.read.option("wholetext", True).text(path)
    urls = F.from_json(F.col("value"), "array<string>")
    return text.select(F.posexplode(urls).alias("position", "url")).select(
        F.col("position").cast("long"), "url")


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """One row per listed URL with its month, region and flattened target file name.

    The last three '/'-segments are month, region and file; month and
    region are the text after the segment's last '='.  Fewer than three
    segments give nulls.  Nothing is trimmed or re-cased.
    """
    parts = F.split(F.col("url"), "/", -1)
    n = F.size(parts)
    enough = n >= 3
    file_ = F.when(enough, F.element_at(parts, -1))
    region = F.when(enough, F.substring_index(F.element_at(parts, -2), "=", -1))
    month = F.when(enough, F.substring_index(F.element_at(parts, -3), "=", -1))
    target = F.concat(F.lit("month-"), month, F.lit("-"), region, F.lit("-"), file_)
    return manifest.select("position", "url", month.alias("month"), region.alias("region"),
                           target.alias("target_name"))


def manifest_selection(manifest: DataFrame, pattern: str, start: int = 0,
                       limit: int | None = None) -> DataFrame:
    """Entries whose URL contains a match of ``pattern``, ranked from 0, sliced.

    The slice is ``start <= rank < start + limit`` of the filtered list in
    position order; ranking is distributed (no single-task window).
    """
    if start < 0 or (limit is not None and limit < 0):
        raise ValueError("start and limit must be non-negative")
    chosen = manifest.filter(F.col("url").rlike(pattern)).select("position", "url")
    ranked = with_global_rank(chosen, [F.col("position")], name="rank", start=0)
    keep = F.col("rank") >= F.lit(start)
    if limit is not None:
        keep = keep & (F.col("rank") < F.lit(start + limit))
    return ranked.filter(keep).select("position", "url", F.col("rank").cast("long"))


def latest_attempts(fetch_attempts: DataFrame) -> DataFrame:
    """Per URL: status of its highest attempt and the number of distinct attempts."""
    once = fetch_attempts.dropDuplicates(["url", "attempt"])
    return once.groupBy("url").agg(
        F.max_by("status", "attempt").alias("last_status"),
        F.count(F.lit(1)).cast("int").alias("attempts"))


def retry_set(manifest: DataFrame, fetch_attempts: DataFrame) -> DataFrame:
    """Listed URLs whose latest logged attempt failed or was cancelled.

    URLs never tried are not retried and logged URLs no longer listed are
    ignored.  After a clean retry the set is empty.
    """
    listed = manifest.groupBy("url").agg(F.min("position").alias("position"))
    last = latest_attempts(fetch_attempts).filter(
        F.col("last_status").isin("failed", "cancelled"))
    return listed.join(last, "url").select("url", "position", "last_status", "attempts")


def fetch_run_summary(fetch_attempts: DataFrame, start: int = 0) -> DataFrame:
    """Per attempt round: files requested, succeeded, failed, cancelled, rows and cursor.

    Repeated log records of one (url, attempt) count once.  ``next_index``
    is ``start + succeeded + failed``, the position a cursor-based run would
    continue from.
    """
    once = fetch_attempts.dropDuplicates(["url", "attempt"])
    st = F.col("status")
    agg = once.groupBy("attempt").agg(
        F.countDistinct("url").alias("requested"),
        F.count_if(st == "ok").alias("succeeded"),
        F.count_if(st == "failed").alias("failed"),
        F.count_if(st == "cancelled").alias("cancelled"),
        F.coalesce(F.sum(F.when(st == "ok", F.col("row_count"))), F.lit(0)).alias("rows_fetched"))
    return agg.select(
        F.col("attempt").cast("int"), F.col("requested").cast("long"),
        F.col("succeeded").cast("long"), F.col("failed").cast("long"),
        F.col("cancelled").cast("long"), F.col("rows_fetched").cast("long"),
        (F.lit(int(start)) + F.col("succeeded") + F.col("failed")).cast("long").alias("next_index"))


def ingest_reconciliation(manifest: DataFrame, fetch_attempts: DataFrame,
                          sightings: DataFrame) -> DataFrame:
    """Files listed and fetched, and rows fetched and stored, per month and region.

    A file counts as fetched when its latest attempt is ``ok``.  Every month and
    region of the manifest or of the sightings has a row.
    """
    files = manifest_entries(manifest).select("url", "month", "region").dropna().distinct()
    last = fetch_attempts.groupBy("url").agg(
        F.max_by(F.struct("status", "row_count"), "attempt").alias("last"))
    ok = F.coalesce(F.col("last.status") == "ok", F.lit(False))
    zero = F.lit(0).cast("long")
    listed = files.join(last, "url", "left").select(
        "month", "region", F.lit(1).cast("long").alias("files"), ok.cast("long").alias("fetched"),
        F.when(ok, F.coalesce("last.row_count", zero)).otherwise(zero).alias("rows_fetched"),
        zero.alias("rows_stored"))
    stored = (sightings.groupBy(F.col("obs_month").cast("string").alias("month"),
                                F.col("state_code").alias("region"))
              .agg(F.count(F.lit(1)).alias("rows_stored"))
              .select("month", "region", zero.alias("files"), zero.alias("fetched"),
                      zero.alias("rows_fetched"), "rows_stored"))
    return listed.unionByName(stored).groupBy("month", "region").agg(
        *(F.sum(c).alias(c) for c in ("files", "fetched", "rows_fetched", "rows_stored")))


MANIFEST_ENTRIES_SQL = """
SELECT position, url,
       CASE WHEN len(string_split(url, '/')) >= 3
            THEN string_split(string_split(url, '/')[-3], '=')[-1] END AS month,
       CASE WHEN len(string_split(url, '/')) >= 3
            THEN string_split(string_split(url, '/')[-2], '=')[-1] END AS region,
       CASE WHEN len(string_split(url, '/')) >= 3
            THEN 'month-' || string_split(string_split(url, '/')[-3], '=')[-1] || '-'
                 || string_split(string_split(url, '/')[-2], '=')[-1] || '-'
                 || string_split(url, '/')[-1] END AS target_name
FROM manifest
"""
RETRY_SET_SQL = """
WITH once AS (SELECT DISTINCT ON (url, attempt) url, attempt, status FROM fetch_attempts),
     last AS (SELECT url, arg_max(status, attempt) AS last_status,
                     count(*)::INTEGER AS attempts FROM once GROUP BY url),
     listed AS (SELECT url, min(position) AS position FROM manifest GROUP BY url)
SELECT l.url, l.position, t.last_status, t.attempts
FROM listed l JOIN last t ON l.url = t.url
WHERE t.last_status IN ('failed', 'cancelled')
"""
FETCH_RUN_SUMMARY_SQL = """
WITH once AS (SELECT DISTINCT ON (url, attempt) * FROM fetch_attempts)
SELECT attempt::INTEGER AS attempt, count(DISTINCT url)::BIGINT AS requested,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS succeeded,
       count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
       count(*) FILTER (WHERE status = 'cancelled')::BIGINT AS cancelled,
       coalesce(sum(row_count) FILTER (WHERE status = 'ok'), 0)::BIGINT AS rows_fetched,
       (count(*) FILTER (WHERE status = 'ok') + count(*) FILTER (WHERE status = 'failed'))::BIGINT
         AS next_index
FROM once GROUP BY attempt
"""
INGEST_RECONCILIATION_SQL = f"""
WITH files AS (SELECT DISTINCT url, month, region FROM ({MANIFEST_ENTRIES_SQL})
               WHERE month IS NOT NULL AND region IS NOT NULL),
     last AS (SELECT DISTINCT ON (url) url, status, row_count FROM fetch_attempts
              ORDER BY url, attempt DESC),
     listed AS (SELECT month, region, count(*) AS files,
                       count(*) FILTER (status = 'ok') AS fetched,
                       coalesce(sum(row_count) FILTER (status = 'ok'), 0) AS rows_fetched
                FROM files LEFT JOIN last USING (url) GROUP BY month, region),
     stored AS (SELECT obs_month::VARCHAR AS month, state_code AS region,
                       count(*) AS rows_stored FROM sightings GROUP BY ALL)
SELECT month, region, coalesce(files, 0)::BIGINT AS files, coalesce(fetched, 0)::BIGINT AS fetched,
       coalesce(rows_fetched, 0)::BIGINT AS rows_fetched,
       coalesce(rows_stored, 0)::BIGINT AS rows_stored
FROM listed FULL JOIN stored USING (month, region)
"""
