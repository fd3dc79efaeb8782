"""Manifest parsing, fetch log, file copies, streaming ingest and partitioned reads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flocklens.operators.common import with_global_rank
from flocklens.plans import ingest
from flocklens.plans.ingest import STANDARD_COLUMNS, standardize
from flocklens.sources import manifest as mf
from flocklens.sources.fetch import fetch_source_files
from flocklens.sources.listed import loaded_sightings
from flocklens.sources.partitioned import partitioned_source_read
from flocklens.sources.tables import MANIFEST_SCHEMA, SIGHTINGS_SCHEMA, read_export, read_sightings, read_table
from flocklens.streaming.ingest import INGEST_COLUMNS, ingest_new_files, ingested_table

ROOT = "https://files.test/birds/"
URLS = [
    ROOT + "obsMonth=5/region=US-NY/p0.parquet",
    ROOT + "obsMonth=5/region=US/p0.parquet",
    ROOT + "obsMonth=6/region=US-CA/p1.parquet",
    ROOT + "obsMonth=7/region=US-TX/p0.parquet",
    ROOT + "obsMonth=6/region=CA-ON/p0.parquet",
    "nosegments.parquet",
    ROOT + "obsMonth=5/region=US-NY/p0.parquet ",
]


def _manifest(spark):
    return spark.createDataFrame([(i, u) for i, u in enumerate(URLS)], MANIFEST_SCHEMA)


def test_manifest_entries(spark):
    got = {r["position"]: r for r in mf.manifest_entries(_manifest(spark)).collect()}
    assert got[0]["target_name"] == "month-5-US-NY-p0.parquet"
    assert (got[1]["month"], got[1]["region"]) == ("5", "US")
    assert got[5]["month"] is None and got[5]["target_name"] is None
    assert got[6]["target_name"] == "month-5-US-NY-p0.parquet "


def test_manifest_selection_slices(spark):
    m = _manifest(spark)
    state = [r["position"] for r in mf.manifest_selection(m, r"US-.+").orderBy("rank").collect()]
    assert state == [0, 2, 3, 6]
    country = [r["position"] for r in mf.manifest_selection(m, r"US[^-].*").collect()]
    assert country == [1]
    sliced = mf.manifest_selection(m, r"US-.+", start=1, limit=2).orderBy("rank").collect()
    assert [(r["position"], r["rank"]) for r in sliced] == [(2, 1), (3, 2)]
    assert mf.manifest_selection(m, r"US-.+", start=9).count() == 0


def test_global_rank_matches_sort(spark, sf001):
    m = read_table(spark, sf001, "manifest")
    got = [(r["position"], r["rank"]) for r in
           mf.manifest_selection(m, ".").orderBy("rank").collect()]
    want = sorted(r["position"] for r in m.filter(F.col("url").rlike(".")).collect())
    assert got == [(p, i) for i, p in enumerate(want)]


def _write_source(base: str, rel: str, rows: int, month: int, code: str) -> None:
    path = os.path.join(base, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    # Made-up sighting rows for the copy test.
    table = pa.table({
        "obs_id": pa.array(range(rows), pa.int64()),
        "common_name": ["Test Bird"] * rows, "observation_count": ["1"] * rows,
        "state_code": [code] * rows, "longitude": [-70.0] * rows, "latitude": [40.0] * rows,
        "observation_date": [dt.date(2024, month, 1)] * rows, "obs_month": [month] * rows,
    })
    pq.write_table(table, path)


def test_fetch_retry_and_ledger(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, target, ledger = f"{base}/src", f"{base}/local", f"{base}/ledger"
    _write_source(src, "obsMonth=5/region=US-NY/p0.parquet", 3, 5, "US-NY")
    _write_source(src, "obsMonth=5/region=US/p0.parquet", 2, 5, "US")
    os.makedirs(f"{src}/obsMonth=6/region=US-CA", exist_ok=True)
    with open(f"{src}/obsMonth=6/region=US-CA/p1.parquet", "wb") as fh:
        fh.write(b"not parquet")  # deliberately corrupt input for the test
    m = _manifest(spark).filter("position < 5")
    first = fetch_source_files(spark, m, r"US-.+", src, ROOT, target, ledger)
    st = {r["url"].split("/")[-2]: r["status"] for r in first.collect()}
    assert st == {"region=US-NY": "ok", "region=US-CA": "failed", "region=US-TX": "failed"}
    copied = loaded_sightings(spark, target).toPandas()
    assert len(copied) == 3 and set(copied.state_code) == {"US-NY"} and copied.obs_id.notna().all()
    os.remove(f"{src}/obsMonth=6/region=US-CA/p1.parquet")
    _write_source(src, "obsMonth=6/region=US-CA/p1.parquet", 4, 6, "US-CA")
    second = fetch_source_files(spark, m, r"US-.+", src, ROOT, target, ledger)
    again = {(r["url"].split("/")[-2], r["attempt"], r["status"]) for r in second.collect()}
    assert again == {("region=US-CA", 2, "ok"), ("region=US-TX", 2, "failed")}
    assert loaded_sightings(spark, target).groupBy("state_code").count().toPandas().set_index(
        "state_code")["count"].to_dict() == {"US-NY": 3, "US-CA": 4}
    log = spark.read.parquet(ledger)
    retry = [r["url"] for r in mf.retry_set(m, log).collect()]
    assert retry == [ROOT + "obsMonth=7/region=US-TX/p0.parquet"]
    summary = {r["attempt"]: r for r in mf.fetch_run_summary(log).collect()}
    assert (summary[1]["succeeded"], summary[1]["failed"], summary[1]["rows_fetched"]) == (1, 2, 3)
    assert summary[2]["next_index"] == 2


def _landing_file(spark, s, folder, name, cond):
    pdf = s.filter(cond).toPandas()
    pq.write_table(pa.Table.from_pandas(pdf, schema=_arrow_schema(), preserve_index=False),
                   os.path.join(folder, name))
    return len(pdf)


def _arrow_schema():
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(SIGHTINGS_SCHEMA)


def test_streaming_ingest_restart(spark, odd):
    s = read_sightings(spark, odd)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    os.makedirs(landing)
    n1 = _landing_file(spark, s, landing, "a.parquet", "obs_month <= 4")
    n2 = _landing_file(spark, s, landing, "b.parquet", "obs_month between 5 and 8")
    ingest_new_files(spark, landing, target, ckpt, max_files_per_batch=1)
    assert len([f for f in os.listdir(f"{ckpt}/commits") if f.isdigit()]) == 2
    assert ingested_table(spark, target).count() == n1 + n2
    n3 = _landing_file(spark, s, landing, "c.parquet", "obs_month > 8")
    ingest_new_files(spark, landing, target, ckpt, max_files_per_batch=1)
    ingest_new_files(spark, landing, target, ckpt, max_files_per_batch=1)
    table = ingested_table(spark, target)
    assert table.columns == INGEST_COLUMNS
    assert table.count() == n1 + n2 + n3 == s.count()
    assert "_spark_metadata" in os.listdir(target)
    assert any(d.startswith("obs_month=") for d in os.listdir(target))
    got = table.groupBy("obs_id", "count_raw").count().exceptAll(
        s.groupBy("obs_id", F.col("observation_count").alias("count_raw")).count())
    assert got.count() == 0


def test_standardize_columns_and_values(spark, odd):
    s = read_sightings(spark, odd)
    t = standardize(s)
    assert t.columns == STANDARD_COLUMNS
    assert t.count() == s.count()
    assert t.filter("count_raw = 'X' and count_int <> 1").count() == 0


def test_partitioned_read_prefers_local_copy(spark, odd):
    s = read_sightings(spark, odd)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s.write.partitionBy("obs_month", "state_code").parquet(f"{base}/local")
    remote = os.path.join(odd, "sightings.parquet")
    local = partitioned_source_read(spark, "HE", 5, local_dir=f"{base}/local", remote_path=remote)
    far = partitioned_source_read(spark, "HE", 5, local_dir=f"{base}/missing", remote_path=remote)
    assert local.count() == far.count() > 0
    jvm = spark.sparkContext._jvm
    plan = jvm.PythonSQLUtils.explainString(local._jdf.queryExecution(), "formatted")
    assert "state_code=US-HE" in plan
    every_month = partitioned_source_read(spark, "HE", None, local_dir=f"{base}/local")
    assert every_month.count() == s.filter("state_code = 'US-HE'").count()


def test_read_manifest_json(spark):
    import json

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{base}/manifest.json", "w") as fh:
        json.dump(URLS, fh)
    got = [(r["position"], r["url"]) for r in
           mf.read_manifest_json(spark, f"{base}/manifest.json").orderBy("position").collect()]
    assert got == list(enumerate(URLS))


def test_read_export_with_portal_names(spark, golden):
    from flocklens.sources.tables import read_export

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up export rows: the golden sightings under the portal's column names.
    renamed = golden.drop("obs_id", "last_edited_date").select(
        *[F.col(c).alias("obsMonth" if c == "obs_month" else c.upper().replace("_", " "))
          for c in golden.columns if c not in ("obs_id", "last_edited_date")])
    renamed.write.parquet(f"{base}/month-5-US-NY-p0.parquet")
    got = read_export(spark, f"{base}/month-*.parquet")
    assert ([(f.name, f.dataType) for f in got.schema]
            == [(f.name, f.dataType) for f in SIGHTINGS_SCHEMA])
    assert got.count() == golden.count()
    assert got.select("obs_id").distinct().count() == golden.count()
    want = golden.drop("obs_id", "last_edited_date").orderBy("common_name", "observation_count")
    have = got.drop("obs_id", "last_edited_date").orderBy("common_name", "observation_count")
    assert have.collect() == want.collect()


def test_streaming_ingest_stopped_midway_then_resumed(spark, odd):
    s = read_sightings(spark, odd)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, target, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    os.makedirs(landing)
    total = 0
    for i, cond in enumerate(["obs_month <= 3", "obs_month between 4 and 6",
                              "obs_month between 7 and 9", "obs_month >= 10"]):
        total += _landing_file(spark, s, landing, f"part{i}.parquet", cond)
    # Stop the first run after a fraction of a second, wherever it is.
    ingest_new_files(spark, landing, target, ckpt, max_files_per_batch=1, timeout_s=0.5)
    ingest_new_files(spark, landing, target, ckpt, max_files_per_batch=1)
    table = ingested_table(spark, target)
    assert table.count() == total == s.count()
    diff = table.groupBy("obs_id", "count_raw", "last_edited").count().exceptAll(
        s.groupBy("obs_id", F.col("observation_count").alias("count_raw"),
                  F.col("last_edited_date").alias("last_edited")).count())
    assert diff.count() == 0


def test_ranks_of_a_large_manifest_are_gapless(spark):
    ranked = with_global_rank(spark.range(300_000).withColumn("x", F.xxhash64("id")),
                              [F.col("x")], start=0)
    found = ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.count("x")).first()
    assert tuple(found) == (300_000, 0, 299_999, 300_000)
