"""Species that are seen on the same visits, and how often compared with chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.operators.common import materialize, with_global_rank
from flocklens.operators.trends import VISIT

MIN_VISITS = 2


def species_together(sightings: DataFrame, min_visits: int = MIN_VISITS) -> DataFrame:
    """Pairs of species found together on at least ``min_visits`` visits.

    A visit is one place on one day; a species counts once per visit.  ``lift``
    is above 1 where two species meet more often than chance would have it.

    Species on too few visits drop out before any pair is formed, and visits
    with the same species are counted as one list.  Pairs are summed up where
    they arise, so what is shuffled is bounded by the pairs of different species.
    """
    seen = materialize(sightings.where("observation_date is not null and common_name <> ''")
                       .select(*VISIT, F.col("common_name").alias("species")).distinct())
    all_visits = seen.select(*VISIT).distinct().count()
    frequent = (seen.groupBy("species").agg(F.count(F.lit(1)).alias("visits"))
                .where(F.col("visits") >= min_visits))
    # Numbers follow the order of names, so the lower number is the lower name.
    species = materialize(with_global_rank(frequent, [F.col("species")], "number"))
    lists = (seen.join(species, "species").groupBy(*VISIT)
             .agg(F.sort_array(F.collect_list("number")).alias("found")).where(F.size("found") > 1)
             .groupBy("found").agg(F.count(F.lit(1)).alias("visits")))
    pairs = (lists.select("visits", "found", F.posexplode("found").alias("at", "a"))
             .select("visits", "a", F.explode(F.slice("found", F.col("at") + 2, F.size("found"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("visits").alias("visits_together"))
             .where(F.col("visits_together") >= min_visits))

    def named(side: str) -> DataFrame:
        return species.select(F.col("number").alias(side), F.col("species").alias(f"species_{side}"),
                              F.col("visits").alias(f"visits_{side}"))

    chance = F.col("visits_a").cast("double") * F.col("visits_b")
    return pairs.join(named("a"), "a").join(named("b"), "b").select(
        "species_a", "species_b", "visits_together", "visits_a", "visits_b",
        (F.col("visits_together").cast("double") * all_visits / chance).alias("lift"))


# Reference SQL (DuckDB, tables as views under their names) for the tests.
SPECIES_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT state_code, locality, observation_date, common_name AS species
           FROM sightings WHERE observation_date IS NOT NULL AND common_name <> ''),
     n AS (SELECT species, count(*) AS visits FROM s GROUP BY ALL),
     v AS (SELECT count(*) AS visits FROM (SELECT DISTINCT state_code, locality, observation_date FROM s)),
     p AS (SELECT a.species AS species_a, b.species AS species_b, count(*) AS visits_together
           FROM s a JOIN s b USING (state_code, locality, observation_date)
           WHERE a.species < b.species GROUP BY ALL HAVING count(*) >= 2)
SELECT species_a, species_b, visits_together, a.visits AS visits_a, b.visits AS visits_b,
       visits_together * v.visits / (a.visits * b.visits) AS lift
FROM p JOIN n a ON a.species = species_a JOIN n b ON b.species = species_b, v
"""
