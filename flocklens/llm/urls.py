"""Judge URLs by a list of hosts and path prefixes.

A rule holds for its host with all subdomains and for paths that start with its
own.  A URL is looked up under its parent hosts and the folders of its path, at
the depths at which rules are listed.
A blocked Bloom filter of the rules answers most of these lookups with "no";
the possible hits go to a hash join with the rules, which removes false ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.operators.common import materialize

FILTER_BLOCKS = 1 << 20  # of 8 words of 32 bits: 32 MB at most, however long the list
WORDS = 8


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    """A path up to its last slash: the key under which its rule is looked up."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _lookups(host: Column, path: Column, host_depths: list[int], path_depths: list[int]) -> Column:
    """Every (parent host, folder) under which a rule for this URL may be listed."""
    def up_to(depths: list[int], most: Column) -> Column:
        return F.filter(F.array(*map(F.lit, sorted(depths))).cast("array<int>"), lambda d: d <= most)

    labels, folders = _labels(host), F.split(path, "/")
    hosts = F.transform(up_to(host_depths, F.size(labels)), lambda k: F.array_join(
        F.slice(labels, F.size(labels) - k + 1, k), "."))
    paths = F.transform(up_to(path_depths, F.size(folders) - 1), lambda k: F.when(
        k == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(folders, F.lit(1), k), "/"), F.lit("/"))))
    return F.flatten(F.transform(hosts, lambda h: F.transform(
        paths, lambda p: F.struct(h.alias("rule_host"), p.alias("folder")))))


def _bits(key: list[Column]) -> tuple[Column, list[Column]]:
    """Block of a key and its one bit in each word of the block."""
    bits = F.xxhash64(F.lit(1), *key)
    return (F.pmod(F.xxhash64(*key), F.lit(FILTER_BLOCKS)),
            [F.call_function("shiftleft", F.lit(1).cast("long"),
                             F.shiftright(bits, 5 * k).bitwiseAND(31).cast("int"))
             for k in range(WORDS)])


def build_filter(rules: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The filter's filled blocks: their sorted numbers and their words."""
    block, bits = _bits([F.col("rule_host"), F.col("folder")])
    rows = (rules.select(block.alias("block"), *(b.alias(f"w{k}") for k, b in enumerate(bits)))
            .groupBy("block").agg(*(F.bit_or(f"w{k}").alias(f"w{k}") for k in range(WORDS)))
            .toPandas().sort_values("block").to_numpy(np.int64).reshape(-1, WORDS + 1))
    return rows[:, 0].copy(), rows[:, 1:].astype(np.uint32)


def _might_hold(block: pd.Series, bits: pd.Series, shared) -> pd.Series:
    numbers, words = shared.value
    wanted, bits = block.to_numpy(np.int64), bits.to_numpy(np.int64)
    if not len(numbers):
        return pd.Series(np.zeros(len(wanted), bool))
    at = np.minimum(np.searchsorted(numbers, wanted), len(numbers) - 1)
    held = numbers[at] == wanted
    for k in range(WORDS):
        held &= words[at, k] >> (bits >> 5 * k & 31).astype(np.uint32) & 1 == 1
    return pd.Series(held)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, host, path, rule and verdict of every row of ``pages``.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has host, path and verdict.
    Of several rules that hold, the longest (host and path together) wins; of
    equally long ones, the one that sorts first.  ``rule`` is its host and path,
    or null where none holds and ``default`` is the verdict.  A null URL, or one
    without ``://``, has an empty host and path.  Repeated pages are judged
    each; rules with a null host or path hold for nothing.
    """
    spark = pages.sparkSession
    listed = materialize(rules.where("host is not null and path is not null").select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"), _folder(F.col("path")).alias("folder")).distinct())
    shared = spark.sparkContext.broadcast(build_filter(listed))
    depths = listed.agg(F.collect_set(F.size(_labels(F.col("rule_host")))).alias("hosts"),
                        F.collect_set(_slashes(F.col("folder"))).alias("paths")).first()

    @F.pandas_udf("boolean")
    def might_hold(block: pd.Series, bits: pd.Series) -> pd.Series:
        return _might_hold(block, bits, shared)

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path"))
    block, _ = _bits([F.col("k.rule_host"), F.col("k.folder")])
    hits = (urls.where("host <> ''").select("host", "path").distinct()
            .withColumn("k", F.explode(_lookups(F.col("host"), F.col("path"), depths["hosts"],
                                               depths["paths"])))
            .where(might_hold(block, F.xxhash64(F.lit(1), "k.rule_host", "k.folder")))
            .select("host", "path", "k.*"))
    rule = F.concat("rule_host", "rule_path")
    judged = (hits.join(listed, ["rule_host", "folder"])
              .where(F.startswith("path", F.col("rule_path")))
              .groupBy("host", "path")
              .agg(F.min(F.struct((-F.length(rule)).alias("n"), rule.alias("rule"),
                                  F.col("rule_verdict").alias("verdict"))).alias("best")))
    return (urls.join(judged, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
