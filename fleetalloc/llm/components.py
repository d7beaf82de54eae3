"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetalloc.session import stage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Links are moved to ever smaller nodes until each component is a star
    around its smallest one: in turn, every node links its larger neighbours,
    then its smaller ones, to the smallest neighbour.  The number of rounds
    grows with the logarithm of the graph's size.  Every round is written to the
    shared folder, which also cuts the lineage.
    """
    stars, before = stage(_distinct(links.select("a", "b")), "components"), None
    while True:
        shape = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if shape == before:
            break
        before = shape
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, larger=True)
        stars = stage(_to_smallest(large, larger=False), "components")
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _distinct(links: DataFrame) -> DataFrame:
    """Links from the larger node ``a`` to the smaller node ``b``, each once."""
    return (links.filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each ``a`` (the larger ones, or all and ``a`` itself) to the smallest one."""
    smallest = links.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("smallest"))
    joined = links.join(smallest, F.col("a") == F.col("centre"))
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.least("a", "smallest").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("smallest").alias("b"))
    return _distinct(moved)
