"""Transitions between consecutive check-ins, by city, country, place and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    equal_null,
    floor,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    xxhash64,
)

from trailmood.functions.clock import HOUR_SECONDS, whole_seconds_between
from trailmood.functions.columns import all_not_null
from trailmood.functions.geo import haversine_km
from trailmood.operators.checkins import TIME_ORDER, located
from trailmood.operators.gazetteer import Gazetteer
from trailmood.primitives.graphs import pagerank
from trailmood.primitives.joins import join_lookup, with_group_aggregates
from trailmood.primitives.ranking import top_per_group, with_global_row_number
from trailmood.primitives.sequences import Sequences
from trailmood.scratch import materialize

_LONG_ROUTE_STOPS = 1000


def city_moves(checkins: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return each user's consecutive check-in pairs in different cities, with the elapsed time."""
    lagged = (
        _city_history(checkins, gazetteer).with_previous("city_ord", "utc_time").rows
    )
    elapsed = (
        (col("utc_time") - col("prev_utc_time")).cast("decimal(18, 6)").cast("double")
    )
    return lagged.filter(col("city_ord") != col("prev_city_ord")).select(
        col("prev_city_ord").alias("from_city_ord"),
        col("city_ord").alias("to_city_ord"),
        "user_id",
        elapsed.alias("seconds"),
    )


def city_flows(checkins: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Compute move count, distinct users and exact median duration per origin-destination pair."""
    flow_keys = ["from_city_ord", "to_city_ord"]
    moves = materialize(city_moves(checkins, gazetteer), "moves")
    flows = moves.groupBy(*flow_keys).agg(
        count("*").alias("n_moves"), count_distinct("user_id").alias("n_users")
    )
    # Use a running count because Spark's built-in median holds a group's distinct values in memory.
    durations = materialize(moves.groupBy(*flow_keys, "seconds").count(), "durations")
    cumulative = (
        Sequences.of(durations, flow_keys, ["seconds"])
        .with_running_sum(up_to=col("count"))
        .rows
    )
    midpoint = col("n_moves") / 2
    return (
        join_lookup(cumulative, materialize(flows, "flows"), flow_keys)
        .filter((col("up_to") >= midpoint) & (col("up_to") - col("count") <= midpoint))
        .groupBy(*flow_keys, "n_moves", "n_users")
        .agg(avg("seconds").alias("median_seconds"))
    )


def city_stays(checkins: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Group each user's consecutive check-ins in the same city into numbered stays."""
    is_new_stay = ~equal_null("city_ord", "prev_city_ord")
    return (
        _city_history(checkins, gazetteer)
        .with_previous("city_ord")
        .with_running_sum(stay_no=is_new_stay.cast("int"))
        .rows.groupBy("user_id", "stay_no", "city_ord")
        .agg(
            F.min("utc_time").alias("first_seen"),
            F.max("utc_time").alias("last_seen"),
            count("*").alias("n_checkins"),
        )
    )


def find_cross_border_sessions(checkins: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Find sessions that span multiple countries and count their crossings in input order."""
    geocoded = gazetteer.assign(checkins.filter(all_not_null("session_id")))
    rows = gazetteer.describe(geocoded, "country").select(
        "session_id", "row_ord", "country"
    )
    rows = materialize(rows, "session-countries").filter(all_not_null("country"))
    country_visits = (
        Sequences.of(rows, ["session_id"], ["row_ord"])
        .with_previous("country")
        .rows.groupBy("session_id", "country")
        .agg(
            count_if(col("country") != col("prev_country")).alias("n_entries"),
            F.min("row_ord").alias("first_row"),
            F.max("row_ord").alias("last_row"),
        )
    )
    summaries = country_visits.groupBy("session_id").agg(
        count("*").alias("n_countries"),
        F.sum("n_entries").alias("n_crossings"),
        min_by("country", "first_row").alias("first_country"),
        max_by("country", "last_row").alias("last_country"),
    )
    return summaries.filter(col("n_countries") >= 2)


def find_popular_routes(
    checkins: DataFrame, gazetteer: Gazetteer, min_sessions: int = 2
) -> DataFrame:
    """Find full intercity routes, in input order, shared by at least ``min_sessions`` sessions."""
    lagged = (
        Sequences.of(located(checkins, "session_id"), ["session_id"], ["row_ord"])
        .enrich(gazetteer.assign)
        .with_previous("city_ord")
        .rows.select("session_id", "row_ord", "prev_city_ord", "city_ord")
    )
    moves = materialize(
        lagged.filter(col("city_ord") != col("prev_city_ord")), "route-moves"
    )

    # Collect a long route into an array only if enough sessions share its length and checksum.
    numbered = (
        Sequences.of(moves, ["session_id"], ["row_ord"]).with_position("move_no").rows
    )
    move_hash = xxhash64("move_no", "prev_city_ord", "city_ord").cast("decimal(28, 0)")
    fingerprints = numbered.groupBy("session_id").agg(
        count("*").alias("n_moves"), F.sum(move_hash).alias("checksum")
    )
    rare_routes = (
        fingerprints.filter(col("n_moves") >= _LONG_ROUTE_STOPS)
        .transform(
            top_per_group, ["n_moves", "checksum"], ["session_id"], min_sessions, "nth"
        )
        .withColumn(
            "n_alike", F.max("nth").over(Window.partitionBy("n_moves", "checksum"))
        )
        .filter(col("n_alike") < min_sessions)
    )
    rare_routes = materialize(rare_routes.select("session_id"), "rare-routes")
    destinations = sort_array(collect_list(struct("row_ord", "city_ord")))["city_ord"]
    routes = (
        join_lookup(moves, rare_routes, ["session_id"], "left_anti")
        .groupBy("session_id")
        .agg(
            concat(array(min_by("prev_city_ord", "row_ord")), destinations).alias(
                "stops"
            )
        )
    )
    route = array_join(col("stops").cast("array<string>"), ">")
    return (
        routes.groupBy(route.alias("route"), size("stops").alias("n_stops"))
        .agg(count("*").alias("n_sessions"))
        .filter(col("n_sessions") >= min_sessions)
    )


def is_impossible_leg(min_km: float = 50.0, max_km_per_hour: float = 1000.0) -> Column:
    """Check whether ``distance_km`` is at least ``min_km`` and too far to cover in ``seconds``."""
    max_distance_km = max_km_per_hour * col("seconds") / HOUR_SECONDS
    return (col("distance_km") >= min_km) & (col("distance_km") > max_distance_km)


def detect_impossible_travel(
    checkins: DataFrame, min_km: float = 50.0, max_km_per_hour: float = 1000.0
) -> DataFrame:
    """Find check-ins that are too far from the user's previous check-in for the elapsed time."""
    sequences = Sequences.of(
        located(checkins, "user_id", "utc_time"), ["user_id"], TIME_ORDER
    )
    legs = sequences.with_previous("row_ord", "utc_time", "lat", "lon").rows.select(
        "row_ord",
        "user_id",
        "prev_row_ord",
        haversine_km("prev_lat", "prev_lon", "lat", "lon").alias("distance_km"),
        whole_seconds_between("prev_utc_time", "utc_time").alias("seconds"),
    )
    return legs.filter(is_impossible_leg(min_km, max_km_per_hour))


def category_transitions(checkins: DataFrame) -> DataFrame:
    """Compute category transition counts and probabilities within sessions, in time order."""
    rows = checkins.filter(all_not_null("session_id", "category", "utc_time"))
    lagged = (
        Sequences.of(rows, ["session_id"], TIME_ORDER).with_previous("category").rows
    )
    counts = (
        lagged.filter(all_not_null("prev_category"))
        .withColumnsRenamed(
            {"prev_category": "from_category", "category": "to_category"}
        )
        .groupBy("from_category", "to_category")
        .agg(count("*").alias("n_transitions"))
    )
    counts = with_group_aggregates(
        materialize(counts, "transitions"),
        ["from_category"],
        n_leaving=F.sum("n_transitions"),
    )
    probability = col("n_transitions") / col("n_leaving")
    return counts.withColumn("probability", probability).drop("n_leaving")


def place_pagerank(checkins: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each place's PageRank in the graph of moves within sessions, in input order."""
    rows = located(checkins, "session_id")
    # Most moves are short, so numbering places by position keeps most edges within a node ID range.
    order_by = [floor("lat"), "lon", "lat"]
    places = materialize(rows.select("lat", "lon").distinct(), "positions")
    places = materialize(with_global_row_number(places, order_by, "node"), "places")
    edges = (
        Sequences.of(rows, ["session_id"], ["row_ord"])
        .enrich(lambda df: join_lookup(df, places, ["lat", "lon"]))
        .with_previous("node")
        .rows.filter(col("node") != col("prev_node"))
        .groupBy(col("prev_node").alias("source"), col("node").alias("target"))
        .agg(count("*").alias("weight"))
    )
    scores = pagerank(places, materialize(edges, "place-moves"), damping)
    return places.join(scores, "node").select("lat", "lon", "score")


def _city_history(checkins: DataFrame, gazetteer: Gazetteer) -> Sequences:
    rows = located(checkins, "user_id", "utc_time")
    return Sequences.of(rows, ["user_id"], TIME_ORDER).enrich(gazetteer.assign)
