"""Typed scans of the input tables.

Every table is read with an explicit schema, so a malformed file fails
loudly instead of silently changing a column's type, and Parquet column
pruning and filter pushdown apply to every downstream query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIGHTINGS_SCHEMA = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("common_name", T.StringType()),
    T.StructField("scientific_name", T.StringType()),
    T.StructField("subspecies_common_name", T.StringType()),
    T.StructField("subspecies_scientific_name", T.StringType()),
    T.StructField("observation_count", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("observation_date", T.DateType()),
    T.StructField("duration_minutes", T.IntegerType()),
    T.StructField("obs_month", T.IntegerType()),
    T.StructField("last_edited_date", T.TimestampType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("url", T.StringType()),
])

FETCH_ATTEMPTS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])

LOOKUP_POINTS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("picked_at", T.TimestampType()),
])

DRILL_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("species", T.StringType()),
])

VERTEX = T.StructType([T.StructField("lng", T.DoubleType()), T.StructField("lat", T.DoubleType())])

REGIONS_SCHEMA = T.StructType([
    T.StructField("region_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("polygons", T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))),
])

REGION_CODES_SCHEMA = T.StructType([
    T.StructField("fips", T.StringType()),
    T.StructField("postal_code", T.StringType()),
])

COUNTIES_SCHEMA = T.StructType([
    T.StructField("county_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("region_name", T.StringType()),
])

MAP_ZONES_SCHEMA = T.StructType(
    [T.StructField("zone_id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in (
        "west", "south", "east", "north", "parallel_1", "parallel_2",
        "origin_lng", "origin_lat", "scale", "offset_x", "offset_y")]
)

SCHEMAS = {
    "sightings": SIGHTINGS_SCHEMA,
    "manifest": MANIFEST_SCHEMA,
    "fetch_attempts": FETCH_ATTEMPTS_SCHEMA,
    "lookup_points": LOOKUP_POINTS_SCHEMA,
    "drill_requests": DRILL_REQUESTS_SCHEMA,
    "regions": REGIONS_SCHEMA,
    "region_codes": REGION_CODES_SCHEMA,
    "counties": COUNTIES_SCHEMA,
    "map_zones": MAP_ZONES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table: ``<tables_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sighting fact table, raw column names, explicit types."""
    return read_table(spark, tables_dir, "sightings")


ROW_INDEX_BITS = 36  # room for the row index of one export file in an id


def _table_name(column: str) -> str:
    """Export column name to table name: 'COMMON NAME' -> common_name, obsMonth -> obs_month."""
    if column == "obsMonth":
        return "obs_month"
    return column.strip().lower().replace(" ", "_")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The portal's raw export (one or many Parquet files, a glob allowed) as sightings.

    Column names are mapped to the table's names (upper case with spaces to
    lower case with underscores) and cast to the sightings types; a column
    the export lacks (such as ``last_edited_date``) is null.  Files are read as
    one table, duplicates kept.

    An export without row ids gets an ``obs_id`` from the place of the row: the
    number of its file among the sorted file paths, and its index in the file.
    """
    from flocklens.operators.common import with_global_rank

    raw = spark.read.parquet(path)
    by_name = {_table_name(c): c for c in raw.columns}
    if "obs_id" not in by_name:
        raw = raw.select("*", F.col("_metadata.file_path").alias("_path"),
                         F.col("_metadata.row_index").alias("_row"))
        files = with_global_rank(raw.select("_path").distinct(), [F.col("_path")], "_file", start=0)
        # One row per file.  Without the hint, all rows of a file may be gathered in one task.
        raw = raw.join(F.broadcast(files), "_path").withColumn(
            "obs_id", F.col("_file") * F.lit(1 << ROW_INDEX_BITS) + F.col("_row"))
        by_name["obs_id"] = "obs_id"
    cols = []
    for field in SIGHTINGS_SCHEMA.fields:
        src = by_name.get(field.name)
        col = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return raw.select(*cols)
