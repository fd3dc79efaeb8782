"""Hot spots: hexagons that, with their neighbours, hold more reports than the map leads to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEIGHBOURS = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]


def hot_spots(hexes: DataFrame, layer: str = "month") -> DataFrame:
    """z-score of each occupied hexagon's neighbourhood within its layer (Getis-Ord).

    ``hexes`` has q, r and count; it is read twice, so pass a written table.
    Each hexagon adds its count to the sums of its six neighbours, so
    neighbours meet without a join of hexagons with hexagons.  The score is null
    where the layer has one hexagon, equal counts, or is one neighbourhood.
    """
    places = F.array(*(F.struct((F.col("q") + dq).alias("q"), (F.col("r") + dr).alias("r"),
                                F.lit((dq, dr) == (0, 0)).alias("own")) for dq, dr in NEIGHBOURS))
    sums = (hexes.select(layer, "count", F.explode(places).alias("to"))
            .groupBy(layer, "to.q", "to.r").agg(
                F.max(F.when(F.col("to.own"), F.col("count"))).alias("count"),
                F.count(F.lit(1)).alias("w"), F.sum("count").alias("s"))
            .where("count is not null"))
    whole = hexes.groupBy(F.col(layer).alias("of")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("count").alias("m"), F.stddev_pop("count").alias("d"))
    n, w = F.col("n").cast("double"), F.col("w").cast("double")
    spread = F.when((n > 1) & (w < n), F.col("d") * F.sqrt((n * w - w * w) / F.greatest(n - 1, F.lit(1.0))))
    return sums.join(whole, F.col(layer) == F.col("of")).select(
        layer, "q", "r", "count", F.try_divide(F.col("s") - w * F.col("m"), spread).alias("z"))
