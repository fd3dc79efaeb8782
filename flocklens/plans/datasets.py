"""The dashboard's page-load datasets, each a job over the sightings table.

Each job reads the sightings folder, computes one dataset, publishes it as
Parquet (sorted the way the page reads it, where it matters) and returns
the published table, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.operators import grids, rollups, rows
from flocklens.operators.common import materialize
from flocklens.operators.sampling import SEED, uniform_sample
from flocklens.session import publish_dir
from flocklens.sources.sinks import write_parquet
from flocklens.sources.tables import read_sightings

OVERVIEW_ROWS = 100_000
SORTED_BY = {"monthly_density_grid": ["month", "lat_bin", "lng_bin"],
             "species_state_totals": ["species", "state"],
             "species_month_totals": ["species", "month"],
             "state_month_totals": ["state", "month"],
             "species_list": ["species"]}


_BUILT_BY = {"density_grid": grids.density_grid, "monthly_density_grid": grids.monthly_density_grid,
             "species_state_totals": rollups.species_state_totals,
             "species_month_totals": rollups.species_month_totals,
             "state_month_totals": rollups.state_month_totals}


def dataset(spark: SparkSession, tables_dir: str, name: str, published: str | None = None) -> DataFrame:
    """One of the page-load datasets, for the charts and maps drawn from it.

    ``published`` is a folder that :func:`dashboard_datasets` wrote.  Without it the
    dataset is built from all sightings.
    """
    if published:
        return spark.read.parquet(f"{published.rstrip('/')}/{name}")
    return _BUILT_BY[name](read_sightings(spark, tables_dir))


def _publish(spark: SparkSession, name: str, df: DataFrame, order_by=None,
             out_dir: str | None = None) -> DataFrame:
    path = out_dir or publish_dir(spark, name)
    write_parquet(df, path, order_by=order_by)
    return spark.read.parquet(path)


def density_grid(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reports and mean flock size per 0.1-degree cell, published as Parquet."""
    return _publish(spark, "density_grid", grids.density_grid(read_sightings(spark, tables_dir)),
                    out_dir=out_dir)


def monthly_density_grid(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """0.1-degree grid per month of year, published ordered by month, lat, lng."""
    grid = grids.monthly_density_grid(read_sightings(spark, tables_dir))
    return _publish(spark, "monthly_density_grid", grid,
                    order_by=["month", "lat_bin", "lng_bin"], out_dir=out_dir)


def species_state_totals(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Birds per species and region, published ordered by species, state."""
    t = rollups.species_state_totals(read_sightings(spark, tables_dir))
    return _publish(spark, "species_state_totals", t, order_by=["species", "state"],
                    out_dir=out_dir)


def species_month_totals(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Birds per species and month of year, published ordered by species, month."""
    t = rollups.species_month_totals(read_sightings(spark, tables_dir))
    return _publish(spark, "species_month_totals", t, order_by=["species", "month"],
                    out_dir=out_dir)


def state_month_totals(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Birds per region and month of year, published ordered by state, month."""
    t = rollups.state_month_totals(read_sightings(spark, tables_dir))
    return _publish(spark, "state_month_totals", t, order_by=["state", "month"],
                    out_dir=out_dir)


def species_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranked distinct species names, published ordered by name."""
    t = rollups.species_list(read_sightings(spark, tables_dir))
    return _publish(spark, "species_list", t, order_by=["species"], out_dir=out_dir)


def overview_sample(spark: SparkSession, tables_dir: str, n: int = OVERVIEW_ROWS,
                    seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Repeatable uniform sample of ``n`` records in the record form, published."""
    s = read_sightings(spark, tables_dir)
    picked = uniform_sample(s, n, seed)
    return _publish(spark, "overview_sample", rows.observation_records(picked), out_dir=out_dir)


def observation_records(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Every report as the fifteen-column record (count as raw text), published."""
    recs = rows.observation_records(read_sightings(spark, tables_dir))
    return _publish(spark, "observation_records", recs, out_dir=out_dir)


def dashboard_datasets(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       sample_rows: int = OVERVIEW_ROWS) -> DataFrame:
    """Rebuild and publish all seven page-load datasets in one run.

    The two grids share one pass over the cells; the three totals and the
    species list share another, each written once.  The seven publishes are
    then independent and are submitted together.  Returns one row per dataset:
    name, path, rows.
    """
    root = out_dir or publish_dir(spark, "dashboard_datasets")
    s = read_sightings(spark, tables_dir)
    parts = datasets_from_sums(materialize(grids.cell_sums(s)), materialize(rollups.bird_sums(s)))
    parts["overview_sample"] = rows.observation_records(uniform_sample(s, sample_rows))

    def publish(name):
        return name, write_parquet(parts[name], f"{root}/{name}", order_by=SORTED_BY.get(name))

    # Submitted together so small jobs share the cluster instead of queueing.
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=4) as pool:
        paths = dict(pool.map(publish, list(parts)))

    summary = None
    for name, path in paths.items():
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), F.lit(path).alias("path"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary


def datasets_from_sums(cells: DataFrame, birds: DataFrame) -> dict[str, DataFrame]:
    """Both grids, the three totals and the species list from their additive sums."""
    density, monthly = grids.grids_from_sums(cells)
    return {"density_grid": density, "monthly_density_grid": monthly,
            **rollups.totals_from_sums(birds)}
