"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molecula.operators.reuse import discard, materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    links: two columns of one type, a link per row in either direction. Nodes
    are integers, or anything else that can be ordered, such as structs.
    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones. Each step
    groups and joins the links, so no node's neighbours are ever gathered, and
    the number of steps grows with the logarithm of a component's size.

    Returns node, component for every node with a link to another.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
        up = (links.join(least.withColumnRenamed("high", "low"), "low")
              .select("high", F.col("least").alias("low")).distinct())
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = (up.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                .unionByName(least.withColumnRenamed("least", "low")))
        used, links = links, materialize(down.distinct())
        discard(used)
        before, state = state, _state(links)
        if before == state:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
