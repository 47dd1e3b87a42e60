"""Activity by place, map cell and city. A place is a distinct pair of valid coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    hour,
    inline,
    lit,
    make_dt_interval,
    pmod,
    shiftright,
    struct,
)

from trailmood.functions.clock import weekday_name
from trailmood.functions.columns import all_not_null
from trailmood.functions.geo import direction, haversine_km, mean_vector
from trailmood.operators.checkins import located
from trailmood.operators.gazetteer import Gazetteer
from trailmood.primitives.graphs import connected_components
from trailmood.primitives.joins import join_lookup
from trailmood.primitives.proximity import (
    CELL_COLUMNS,
    with_nearby_cells,
    with_grid_cell,
)
from trailmood.primitives.ranking import get_first_per_group, top_per_group
from trailmood.scratch import materialize

# (north, east) offsets to four of a cell's eight neighbours; the rest are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def place_categories(checkins: DataFrame) -> DataFrame:
    """Return the most frequent non-null ``category`` per place, breaking ties by name."""
    counts = located(checkins, "category").groupBy("lat", "lon", "category").count()
    return get_first_per_group(
        counts, ["lat", "lon"], [desc("count"), "category"]
    ).drop("count")


def top_places(checkins: DataFrame, gazetteer: Gazetteer, n: int = 10) -> DataFrame:
    """Return the top ``n`` places in each city by distinct visitor count."""
    places = gazetteer.assign(
        located(checkins).groupBy("lat", "lon").agg(*_footfall_aggregates())
    )
    sort_keys = [desc("n_users"), desc("n_checkins"), "lat", "lon"]
    ranked_places = top_per_group(places, ["city_ord"], sort_keys, n, "place_rank")
    return ranked_places.join(
        place_categories(checkins), ["lat", "lon"], "left"
    ).select(
        "city_ord", "place_rank", "lat", "lon", "category", "n_users", "n_checkins"
    )


def find_nearest_cities(
    checkins: DataFrame, gazetteer: Gazetteer, k: int = 3
) -> DataFrame:
    """Return the ``k`` nearest gazetteer entries and their distances for each visited place."""
    places = located(checkins).select("lat", "lon").distinct()
    nearest = gazetteer.describe(
        gazetteer.candidates(places, k), "city_lat", "city_lon"
    )
    distance = haversine_km("lat", "lon", "city_lat", "city_lon").alias("distance_km")
    return nearest.select("lat", "lon", "city_rank", "city_ord", distance)


def city_catchment(
    checkins: DataFrame, cities: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Count check-ins and users within ``radius_km`` of each city with valid coordinates.

    Catchments can overlap, so a check-in may count towards several cities.
    """
    located_cities = located(cities)
    centres = located_cities.select(
        "city_ord", col("lat").alias("city_lat"), col("lon").alias("city_lon")
    )
    candidates = join_lookup(
        with_grid_cell(
            located(checkins).select("user_id", "lat", "lon"), "lat", "lon", radius_km
        ),
        with_nearby_cells(centres, "city_lat", "city_lon", radius_km),
        CELL_COLUMNS,
    )
    within_radius = candidates.filter(
        haversine_km("lat", "lon", "city_lat", "city_lon") <= radius_km
    )
    counts = within_radius.groupBy("city_ord").agg(*_footfall_aggregates())
    catchments = located_cities.select("city_ord", "city").join(
        counts, "city_ord", "left"
    )
    return catchments.fillna({"n_checkins": 0, "n_users": 0})


def density_grid(
    checkins: DataFrame, zoom_levels: Sequence[int] = (0, 3, 6)
) -> DataFrame:
    """Count check-ins and users per map cell; zoom level z has 2 ** z cells per degree."""
    max_zoom = max(zoom_levels)
    visits = located(checkins).groupBy(*_map_cell(2**max_zoom), "user_id").count()
    # Roll up coarser levels from the finest level's per-user counts to avoid rescanning check-ins.
    levels = [
        struct(
            lit(2**zoom).alias("cells_per_degree"),
            shiftright("cell_y", max_zoom - zoom).alias("cell_y"),
            shiftright("cell_x", max_zoom - zoom).alias("cell_x"),
        )
        for zoom in zoom_levels
    ]
    return (
        visits.select("user_id", "count", inline(array(*levels)))
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            F.sum("count").alias("n_checkins"),
            count_distinct("user_id").alias("n_users"),
        )
    )


def find_hotspots(
    checkins: DataFrame, cells_per_degree: int = 128, min_users: int = 3
) -> DataFrame:
    """Cluster map cells that have at least ``min_users`` users and share a side or corner."""
    cells_per_180_deg = 180 * cells_per_degree

    def wrap_cell_x(cell_x: Column) -> Column:
        return (
            pmod(cell_x + cells_per_180_deg, 2 * cells_per_180_deg) - cells_per_180_deg
        )

    def to_cell_id(cell_y: Column, cell_x: Column) -> Column:
        return (
            cell_y.cast("bigint") * (2 * cells_per_180_deg)
            + wrap_cell_x(cell_x)
            + cells_per_180_deg
        )

    grid_row, grid_column = _map_cell(cells_per_degree)
    cell_y, cell_x = col("cell_y"), col("cell_x")
    dense_cells = (
        located(checkins)
        .groupBy(grid_row, wrap_cell_x(grid_column).alias("cell_x"))
        .agg(count_distinct("user_id").alias("n_users"))
        .filter(col("n_users") >= min_users)
    )
    dense_cells = materialize(
        dense_cells.withColumn("node", to_cell_id(cell_y, cell_x)), "dense-cells"
    )

    neighbours = [to_cell_id(cell_y + dy, cell_x + dx) for dy, dx in _NEIGHBOUR_OFFSETS]
    # Add self-loops so that an isolated cell forms its own hotspot.
    candidate_edges = dense_cells.select(
        "node", explode(array("node", *neighbours))
    ).toDF("a", "b")
    edges = candidate_edges.join(
        dense_cells.select(col("node").alias("b")), "b", "left_semi"
    )
    min_cell_id = col("component")
    return dense_cells.join(connected_components(edges), "node").select(
        "cell_y",
        "cell_x",
        "n_users",
        floor(min_cell_id / (2 * cells_per_180_deg)).cast("int").alias("hotspot_y"),
        (pmod(min_cell_id, 2 * cells_per_180_deg) - cells_per_180_deg)
        .cast("int")
        .alias("hotspot_x"),
        col("component_size").alias("hotspot_cells"),
    )


def category_hour_profile(checkins: DataFrame) -> DataFrame:
    """Count check-ins by category, local weekday and hour, with their share of the category total."""
    local_time = col("utc_time") + make_dt_interval(mins=col("tz_offset_min"))
    counts = (
        checkins.filter(all_not_null("category", "utc_time", "tz_offset_min"))
        .withColumns(
            {"weekday": weekday_name(local_time), "local_hour": hour(local_time)}
        )
        .groupBy("category", "weekday", "local_hour")
        .agg(count("*").alias("n_checkins"))
    )
    # Each window partition has at most 168 rows, one per hour of the week.
    total = F.sum("n_checkins").over(Window.partitionBy("category"))
    return counts.withColumn("share", col("n_checkins") / total)


def refine_city_centres(
    checkins: DataFrame, cities: DataFrame, n_iterations: int = 5
) -> DataFrame:
    """Refine city centres with ``n_iterations`` rounds of spherical k-means over the check-ins."""
    places = materialize(located(checkins).groupBy("lat", "lon").count(), "places")
    centres = located(cities).select(
        "city_ord", "lat", "lon", lit(0).alias("n_checkins")
    )
    mean_lat, mean_lon = direction()
    for _ in range(n_iterations):
        clusters = Gazetteer(centres).tag(places).groupBy("city_ord")
        centroids = clusters.agg(
            F.sum("count").alias("n_assigned"), *mean_vector("count")
        )
        updated_centres = centres.join(centroids, "city_ord", "left").select(
            "city_ord",
            coalesce(mean_lat, "lat").alias("lat"),
            coalesce(mean_lon, "lon").alias("lon"),
            coalesce("n_assigned", lit(0)).alias("n_checkins"),
        )
        centres = materialize(updated_centres, "centres")
    return centres


def check_tweet_places(tweets: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Count tweets by their stated city and the gazetteer entry nearest to their coordinates."""
    city_tweets = (
        located(tweets, "city")
        .filter(col("place_type") == "city")
        .select(col("city").alias("stated_city"), "lat", "lon")
    )
    nearest = gazetteer.describe(
        gazetteer.assign(city_tweets), "city", "city_lat", "city_lon"
    )
    return nearest.groupBy(
        "stated_city", "city_ord", col("city").alias("nearest_city")
    ).agg(
        col("stated_city").eqNullSafe(col("city")).alias("agrees"),
        count("*").alias("n_tweets"),
        avg(haversine_km("lat", "lon", "city_lat", "city_lon")).alias("mean_km"),
    )


def _footfall_aggregates() -> list[Column]:
    return [count("*").alias("n_checkins"), count_distinct("user_id").alias("n_users")]


def _map_cell(cells_per_degree: int) -> tuple[Column, Column]:
    return (
        floor(col("lat") * cells_per_degree).cast("int").alias("cell_y"),
        floor(col("lon") * cells_per_degree).cast("int").alias("cell_x"),
    )
