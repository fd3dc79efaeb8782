"""Publishing results: Parquet, JSON lines and delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TEXT_FILE = 500_000


def write_parquet(df: DataFrame, path: str, order_by: list[str] | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet, globally sorted by ``order_by`` when given."""
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema, sep: str = ",") -> DataFrame:
    """Read text written by :func:`write_delimited` back, values unchanged."""
    return (spark.read.option("header", True).option("sep", sep).option("multiLine", True)
            .option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(schema).csv(path))


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """JSON lines with explicit nulls (every field present on every line)."""
    writer = df.write.mode("overwrite").option("ignoreNullFields", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> str:
    """Delimited text with a header line, RFC 4180 quoting (quotes doubled).

    Values are written exactly: Spark's default trimming of leading and
    trailing white space is switched off.  Since values may hold line breaks,
    one task reads a whole file, so the rows of a file are limited.
    """
    (df.write.mode("overwrite").option("header", True).option("sep", sep)
     .option("maxRecordsPerFile", ROWS_PER_TEXT_FILE)
     .option("quote", '"').option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path
