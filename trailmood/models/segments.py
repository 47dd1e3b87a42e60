"""Clusters users into segments by the venue categories they visit."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from trailmood.functions.columns import all_not_null
from trailmood.primitives.joins import join_lookup, with_group_aggregates
from trailmood.primitives.ranking import with_global_row_number
from trailmood.scratch import materialize

_N_RESTARTS = 3


def segment_users(
    checkins: DataFrame, n_segments: int = 5, min_checkins: int = 10
) -> DataFrame:
    """Return each active user's ``segment`` and their profile's ``distance`` to its centroid.

    A profile holds each category's share of the user's check-ins, as a sparse vector with one
    dimension per category. Profiles are clustered using the best of several k-means runs, and no
    segment is left empty if there are enough distinct profiles.
    """
    counts = checkins.filter(all_not_null("user_id", "category")).groupBy(
        "user_id", "category"
    )
    counts = materialize(counts.count(), "user-categories")
    shares = (
        with_group_aggregates(counts, ["user_id"], n_checkins=F.sum("count"))
        .filter(col("n_checkins") >= min_checkins)
        .withColumn("share", col("count") / col("n_checkins"))
    )
    shares = materialize(shares, "profiles")
    users = _with_distances(_cluster_users(shares, n_segments), shares)
    for _ in range(n_segments - 1):
        used_segments = {
            row.segment for row in users.select("segment").distinct().collect()
        }
        empty_segments = sorted(set(range(n_segments)) - used_segments)
        outlier = _find_worst_fit_profile(users) if empty_segments else None
        if outlier is None:
            break
        segment = when(col("profile") == outlier, empty_segments[0]).otherwise(
            col("segment")
        )
        users = _with_distances(users.withColumn("segment", segment), shares)
    return users.select("user_id", "n_checkins", "segment", "distance")


def _cluster_users(shares: DataFrame, n_segments: int) -> DataFrame:
    """Assign each user a ``segment`` and a ``profile`` hash that identifies identical profiles."""
    category_index = with_global_row_number(
        shares.select("category").distinct(), ["category"], "axis"
    )
    entries = sort_array(collect_list(struct((col("axis") - 1).alias("axis"), "share")))
    vectors = (
        join_lookup(shares, category_index, ["category"])
        .groupBy("user_id")
        .agg(
            bit_xor(xxhash64("category", "share")).alias("profile"),
            _sparse_vector(
                category_index.count(), entries["axis"], entries["share"]
            ).alias("features"),
        )
    )
    vectors = materialize(vectors, "profile-vectors")
    if vectors.isEmpty():
        return vectors.withColumn("segment", lit(0))
    k_means = KMeans(k=n_segments, maxIter=100)
    models = [k_means.setSeed(seed).fit(vectors) for seed in range(_N_RESTARTS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return materialize(
        best_model.setPredictionCol("segment").transform(vectors), "segments"
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector through a JSON round trip, as Spark SQL has no constructor for one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(
        *[value.alias(name) for name, value in fields.items()]
    ).alias("vector")
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector_struct)), schema)["vector"]


def _with_distances(users: DataFrame, shares: DataFrame) -> DataFrame:
    """Add each user's exact Euclidean distance to their segment centroid, over all categories."""
    users = users.select("user_id", "profile", "segment")
    with_sizes = with_group_aggregates(users, ["segment"], n_members=count("*"))
    members = materialize(
        join_lookup(shares, with_sizes, ["user_id"]), "segment-shares"
    )
    centroids = members.groupBy("segment", "category").agg(
        (F.sum("share") / F.max("n_members")).alias("mean")
    )
    mean_sq = F.pow("mean", 2.0)
    centroids = with_group_aggregates(
        materialize(centroids, "segment-means"),
        ["segment"],
        norm=F.sum(mean_sq),
        width=count("*"),
    )
    # Each category the user never visits adds its squared mean to the squared distance.
    unvisited_sq = when(count("*") < F.max("width"), F.max("norm") - F.sum(mean_sq))
    distance_sq = F.sum(F.pow(col("share") - col("mean"), 2.0)) + greatest(
        unvisited_sq, lit(0.0)
    )
    distances = (
        join_lookup(members, centroids, ["segment", "category"])
        .groupBy("user_id", "profile", "segment", "n_checkins")
        .agg(sqrt(distance_sq).alias("distance"))
    )
    return materialize(distances, "segment-distances")


def _find_worst_fit_profile(users: DataFrame) -> int | None:
    """Return the profile farthest from its centroid among segments with multiple profiles."""
    flagged = with_group_aggregates(
        users, ["segment"], is_mixed=F.min("profile") != F.max("profile")
    )
    farthest = flagged.filter("is_mixed").orderBy(desc("distance"), "profile").first()
    return farthest.profile if farthest else None
