"""Join and ranking building blocks used across the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def with_global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                     start: int = 1) -> DataFrame:
    """Number all rows by ``order`` without gathering them in one task.

    Rows are range-partitioned on the order keys and written with the number of
    their partition; ranks and per-partition offsets (one row per partition)
    both come from that copy, so they always agree.  Equal keys may take either
    of their numbers.
    """
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = materialize(df.repartitionByRange(int(parts), *order)
                         .withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")
                               + F.lit(start - 1)))
            .drop("_part", "_local", "_offset"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    Cuts the lineage (a lost executor recomputes from the written table, not
    from the source scan) and lets several consumers read a result that was
    computed once.  The table goes to a fresh folder under
    ``spark.checkpoint.dir``, packed tightly since it may stay for long.  Unlike ``DataFrame.checkpoint``, which
    computes the plan once to count it and again to save it, this runs the
    plan once.
    """
    from flocklens.session import shared_dir

    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stage-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

