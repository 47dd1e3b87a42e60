"""Infer venues, which the feed does not identify, by clustering near-duplicate places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, min_by, struct, when

from trailmood.operators.checkins import located
from trailmood.operators.meetings import PLACE_KEYS
from trailmood.primitives.graphs import label_components
from trailmood.primitives.joins import with_group_aggregates
from trailmood.primitives.proximity import find_min_rank_within_radius
from trailmood.primitives.ranking import with_global_row_number
from trailmood.scratch import materialize


def assign_places_to_venues(checkins: DataFrame, radius_km: float = 0.1) -> DataFrame:
    """Cluster nearby places of the same subcategory into venues.

    Each place takes its most frequent non-empty subcategory. Its parent is the place of that
    subcategory with the most check-ins within ``radius_km``, with ties broken by lowest
    coordinates. Its venue is the root of the resulting tree.

    Returns one row per place with ``n_checkins``, ``subcategory``, ``venue_lat``, ``venue_lon``
    and ``venue_checkins``.
    """
    subcategory_counts = located(checkins).groupBy(*PLACE_KEYS, "subcategory").count()
    sort_key = when(col("subcategory") != "", struct(-col("count"), "subcategory"))
    places = subcategory_counts.groupBy(*PLACE_KEYS).agg(
        F.sum("count").alias("n_checkins"),
        F.min(sort_key)["subcategory"].alias("subcategory"),
    )
    places = with_global_row_number(places, [desc("n_checkins"), *PLACE_KEYS], "rank")

    # The struct makes the join key null-safe. Edges point to lower ranks, so each tree's root
    # is the node with its minimum rank.
    nodes = places.select(*PLACE_KEYS, "rank", struct("subcategory").alias("kind"))
    edges = find_min_rank_within_radius(
        materialize(nodes, "ranked-places"), ["kind"], radius_km
    )
    components = label_components(edges.toDF("a", "b")).toDF("rank", "venue")
    venue_places = places.join(components, "rank", "left").withColumn(
        "venue", coalesce("venue", "rank")
    )
    with_venue_stats = with_group_aggregates(
        materialize(venue_places, "venue-places"),
        ["venue"],
        venue_lat=min_by("lat", "rank"),
        venue_lon=min_by("lon", "rank"),
        venue_checkins=F.sum("n_checkins"),
    )
    return with_venue_stats.drop("rank", "venue")
