"""Listed files are loaded once each, whatever state they are in; alerts are raised once."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from flocklens.plans import ingest
from flocklens.sources import listed
from tests.conftest import duck


def _one_file(df, folder) -> str:
    df.coalesce(1).write.parquet(str(folder))
    return next(f"{folder}/{f}" for f in os.listdir(folder) if f.endswith(".parquet"))


def test_bad_files_stop_nothing_and_reruns_add_nothing(spark, golden, tmp_path):
    whole = _one_file(golden, tmp_path / "a b+c%20")
    late = _one_file(golden.where("obs_id = 1").withColumn("obs_id", F.lit(99).cast("long")), tmp_path / "late")
    data = open(whole, "rb").read()
    # Corrupted on purpose: one file is cut, another has damaged pages behind a good footer.
    (tmp_path / "cut.parquet").write_bytes(data[:len(data) // 2])
    (tmp_path / "pages.parquet").write_bytes(data[:4] + b"\xff" * 600 + data[604:])
    paths = {"whole": whole, "cut": f"{tmp_path}/cut.parquet", "pages": f"{tmp_path}/pages.parquet",
             "late": f"{tmp_path}/not-there", "null": None}
    target = f"{tmp_path}/target"

    def load():
        files = spark.createDataFrame(list(paths.items()) * 2, "url string, path string")
        return {r["url"]: (r["status"], r["rows_loaded"]) for r in listed.load_listed_files(files, target).collect()}

    want = {"whole": ("loaded", 8), "cut": ("damaged", 0), "pages": ("damaged", 0), "late": ("missing", 0),
            "null": ("missing", 0)}
    assert load() == want
    for _ in range(2):
        rows = listed.loaded_sightings(spark, target)
        assert rows.exceptAll(golden).count() == 0 and rows.count() == 8
        assert load() == want
    paths["late"] = late
    assert load() == want | {"late": ("loaded", 1)}
    assert listed.loaded_sightings(spark, target).count() == 9


RARE_SPECIES_SQL = """
WITH s AS (SELECT *, last_edited_date < '2024-01-01'::TIMESTAMP AS old FROM sightings WHERE common_name <> ''),
     n AS (SELECT common_name, state_code, count(*) AS n FROM s WHERE old GROUP BY ALL),
     t AS (SELECT state_code, sum(n) AS total FROM n GROUP BY ALL)
SELECT DISTINCT common_name, state_code,
       (date_trunc('month', observation_date) - to_months((month(observation_date) % 3)::INTEGER))::DATE AS season
FROM s LEFT JOIN n USING (common_name, state_code) LEFT JOIN t USING (state_code)
WHERE NOT old AND (n IS NULL OR n * 2000 < total) AND last_edited_date::DATE - observation_date <= 30
"""


def test_alerts_are_raised_once(spark, sf001, tmp_path):
    want = set(duck(sf001).execute(RARE_SPECIES_SQL).fetchall())
    for _ in range(2):
        found = [(r["species"], r["state_code"], r["season_start"]) for r in ingest.rare_species_alerts(
            spark, sf001, f"{tmp_path}/state").collect()]
        assert len(found) == len(set(found)) > 0
        assert set(found) == {(a, b, c.date() if isinstance(c, dt.datetime) else c) for a, b, c in want}
