"""Detect travel regions as communities of cities by maximizing weighted modularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from trailmood.operators.gazetteer import Gazetteer
from trailmood.operators.travel import city_moves
from trailmood.primitives.communities import CommunityPartition
from trailmood.primitives.joins import with_group_aggregates
from trailmood.scratch import materialize


def detect_travel_regions(
    checkins: DataFrame, gazetteer: Gazetteer, block_links: int = 100_000
) -> DataFrame:
    """Return ``n_moves`` and ``region_id`` for each city with at least one move.

    ``region_id`` is the lowest ``city_ord`` in the region. The result is a local optimum: neither
    reassigning a city nor merging two regions increases modularity. Its modularity is never lower
    than that of grouping by country. ``block_links`` is the number of edges processed per task.
    """
    move_counts = (
        city_moves(checkins, gazetteer).groupBy("from_city_ord", "to_city_ord").count()
    )
    move_counts = materialize(move_counts.toDF("node", "other", "weight"), "city-pairs")
    edges = move_counts.union(move_counts.select("other", "node", "weight"))
    weighted_degrees = edges.groupBy(col("node").alias("city_ord")).agg(
        F.sum("weight").alias("n_moves")
    )
    cities = materialize(gazetteer.describe(weighted_degrees, "country"), "cities")

    def init_communities(column: str) -> CommunityPartition:
        labels = cities.select("city_ord", xxhash64(column)).toDF("node", "community")
        return CommunityPartition(edges, labels, block_links)

    regions = init_communities("city_ord").settled()
    countries = init_communities("country")
    if regions.modularity < countries.modularity:
        regions = countries.settled()
    city_regions = cities.drop("country").join(
        regions.labels.toDF("city_ord", "region"), "city_ord"
    )
    return with_group_aggregates(
        city_regions, ["region"], region_id=F.min("city_ord")
    ).drop("region")
