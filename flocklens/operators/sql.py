"""Ad hoc SQL over the sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_QUERY = "SELECT * FROM sightings"


def query_sightings(sightings: DataFrame, sql: str = DEFAULT_QUERY,
                    view: str = "sightings") -> DataFrame:
    """Register the rows as a temporary view named ``view`` and run ``sql`` on it.

    The view carries the raw column names and types; the query is planned
    by Catalyst like any other, with pushdown into the underlying scan.
    """
    sightings.createOrReplaceTempView(view)
    return sightings.sparkSession.sql(sql)


AD_HOC_SQL_SQL = DEFAULT_QUERY
