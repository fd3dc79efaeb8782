"""Exact duplicates by merging sorted runs of text digests.

Each input partition forms a run that keeps one entry per digest: its best
document and how many it stands for.  Runs are then merged several at a time,
round by round, until one is left.  A text that makes up a third of the corpus
so reaches every task as a handful of entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.llm.columns import ROW_KEY, filtered, with_row_key
from flocklens.operators.common import materialize

WHITE_SPACE = " \t\n\x0b\f\r"

FIRST_RUNS = 64  # runs before the first merge
FAN_IN = 8  # runs that one merge takes

EXACT_DUPLICATES_SQL = r"""
WITH t AS (SELECT doc_id, length(coalesce(text, '')) AS n,
                  sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS h
           FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY h) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept,
       h AS text_sha256
FROM t WINDOW w AS (PARTITION BY h ORDER BY n DESC, doc_id)
"""


def without_white_space(text: Column) -> Column:
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _groups(docs: DataFrame, *row_key: str) -> DataFrame:
    """Each row's id, key and digest with the size and ``best`` row of its group."""
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = without_white_space(text)
    rows = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), *row_key,
        F.length(text).alias("n"), F.length(plain).alias("plain_n"),
        F.unhex(F.sha2(plain.cast("binary"), 256)).alias("digest"),
        (F.spark_partition_id() % FIRST_RUNS).alias("run")))
    best = F.struct((-F.col("n")).alias("n"), F.col("doc_id").isNull().alias("unnamed"),
                    F.col("doc_id").alias("id"), *row_key)
    merged = (rows.groupBy("run", "digest", "plain_n")
              .agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size")))
    runs = FIRST_RUNS
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = (merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
                  .groupBy("run", "digest", "plain_n")
                  .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
    return rows.join(merged.drop("run"), ["digest", "plain_n"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stands for each one: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without their ASCII white space.
    Of equal texts the longest original stays, then the smallest ``doc_id``.
    A null text counts as empty.  Rows that repeat an id are counted one by
    one and marked alike; a null id is the last choice.
    """
    return _groups(docs).select(
        "doc_id", F.col("best.id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all columns of ``docs``.

    Rows are told apart by a key of their own, so null or repeated ids neither
    take other texts with them nor keep copies.
    """
    def one_per_group(docs: DataFrame) -> DataFrame:
        keyed = with_row_key(docs)
        dropped = _groups(keyed, ROW_KEY).where(F.col(ROW_KEY) != F.col(f"best.{ROW_KEY}"))
        return keyed.join(dropped.select(ROW_KEY), ROW_KEY, "left_anti")

    return filtered(docs, [ROW_KEY], one_per_group)
