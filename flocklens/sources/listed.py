"""Load listed files into one table, whatever state some of them are in.

A small task looks at each file's footer, which tells whether the file is whole
and how many rows it has.  Spark then reads the good ones and writes their rows.
Each run writes to a folder of its own and records afterwards which files it
loaded; readers only see rows that are on record.  A run that is stopped
therefore leaves no trace, and one that is repeated adds nothing.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flocklens.operators.common import materialize
from flocklens.sources.tables import SIGHTINGS_SCHEMA

LOADED, DAMAGED, MISSING = "loaded", "damaged", "missing"
LEDGER = "url string, path string, status string, rows_loaded long, run string"
# Columns a sighting file must carry to be accepted.
REQUIRED_COLUMNS = {"obs_id", "common_name", "observation_count", "state_code", "longitude", "latitude",
                    "observation_date"}


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def open_location(path: str):
    """File system and path of a location given as a path or URI."""
    from pyarrow import fs

    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each file is there and whole, its number of rows, and its columns with their types."""
    import pyarrow.parquet as pq

    for batch in batches:
        states, rows, layouts = [], [], []
        for path in batch.column("path").to_pylist():
            layout = ""
            try:
                if not path:
                    raise FileNotFoundError
                files, name = open_location(path)
                with files.open_input_file(name) as source:
                    footer = pq.ParquetFile(source)
                    layout = footer.schema_arrow.remove_metadata().to_string()
                    fit = REQUIRED_COLUMNS <= set(footer.schema_arrow.names)
                    rows.append(footer.metadata.num_rows if fit else 0)
                states.append(LOADED if fit else DAMAGED)
            except (FileNotFoundError, IsADirectoryError):
                states.append(MISSING)
                rows.append(0)
            except (pa.ArrowException, OSError, ValueError):
                states.append(DAMAGED)
                rows.append(0)
            layouts.append(layout)
        yield pa.record_batch([batch.column("url"), batch.column("path"), pa.array(states, pa.string()),
                               pa.array(rows, pa.int64()), pa.array(layouts, pa.string())],
                              ["url", "path", "status", "n", "layout"])


def _plain(path: Column) -> Column:
    """A path as listed, from the encoded form in which Spark names a row's file."""
    return F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^file:/+", "/")


def _read_alike(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of files that have the same columns and types, as sightings."""
    raw = (spark.read.option("ignoreCorruptFiles", True).option("ignoreMissingFiles", True)
           .parquet(*paths))
    return raw.select(*((F.col(f.name).try_cast(f.dataType) if f.name in raw.columns else
                         F.lit(None).cast(f.dataType)).alias(f.name) for f in SIGHTINGS_SCHEMA),
                      _plain(F.col("_metadata.file_path")).alias("file"))


def load_listed_files(files: DataFrame, target: str) -> DataFrame:
    """Load all files of ``files`` (url, path) that aren't loaded yet; one row per url.

    Columns: url, status and rows_loaded.  A file is 'missing', 'damaged' (its
    footer can't be read, a needed column is missing, or it has fewer rows than it
    promises) or 'loaded'.  Missing and
    damaged files are tried again by the next run.  Files may differ in columns and
    types: a value that doesn't fit the table's type becomes null.  ``loaded_sightings`` reads
    the table, which is partitioned by obs_month and state_code within each run.
    """
    spark, run = files.sparkSession, uuid.uuid4().hex
    files = files.select("url", F.coalesce("path", F.lit("")).alias("path")).dropDuplicates(["url"])
    known = ledger(spark, target)
    todo = files.join(known.where(F.col("status") == LOADED), "url", "left_anti")
    checked = materialize(todo.repartition("url").mapInArrow(
        _footers, "url string, path string, status string, n long, layout string"))
    # Spark's reader lists its files in the driver in any case; only paths are held here.
    alike = defaultdict(list)
    for r in checked.where(F.col("status") == LOADED).select("layout", "path").distinct().toLocalIterator():
        alike[r["layout"]].append(r["path"])
    found = spark.createDataFrame([], "file string, n_read long")
    if alike:
        rows = reduce(DataFrame.unionByName, (_read_alike(spark, paths) for paths in alike.values()))
        rows = rows.withColumn("run", F.lit(run))
        (rows.hint("rebalance", "obs_month", "state_code").write.mode("append")
         .partitionBy("run", "obs_month", "state_code").parquet(f"{target}/table"))
        found = (_table(spark, target).where(F.col("run") == run)
                 .groupBy("file").agg(F.count(F.lit(1)).alias("n_read")))
    n_read = F.coalesce("n_read", F.lit(0))
    status = F.when((F.col("status") == LOADED) & (n_read != F.col("n")), DAMAGED).otherwise(F.col("status"))
    (checked.withColumn("file", F.regexp_replace("path", "^file:/+", "/")).join(found, "file", "left")
     .select("url", F.col("file").alias("path"), status.alias("status"),
             F.when(status == LOADED, n_read).otherwise(0).alias("rows_loaded"), F.lit(run).alias("run"))
     .write.mode("append").parquet(f"{target}/ledger"))
    best = F.max(F.struct(F.col("status") == LOADED, F.col("run") == run, "status", "rows_loaded"))
    return (ledger(spark, target).join(files.select("url"), "url", "left_semi")
            .groupBy("url").agg(best.alias("best")).select("url", "best.status", "best.rows_loaded"))


def ledger(spark: SparkSession, target: str) -> DataFrame:
    """What each run found: url, path, status, rows_loaded and run."""
    if not path_exists(spark, f"{target}/ledger"):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(f"{target}/ledger")


def _table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(T.StructType([*SIGHTINGS_SCHEMA.fields, T.StructField("file", T.StringType()),
                                           T.StructField("run", T.StringType())])).parquet(f"{target}/table")


def loaded_sightings(spark: SparkSession, target: str) -> DataFrame:
    """The rows of all loaded files, values unchanged."""
    files = ledger(spark, target).where(F.col("status") == LOADED).select(F.col("path").alias("file"), "run")
    if not path_exists(spark, f"{target}/table"):
        return spark.createDataFrame([], SIGHTINGS_SCHEMA)
    return _table(spark, target).join(files, ["file", "run"], "left_semi").select(*SIGHTINGS_SCHEMA.names)
