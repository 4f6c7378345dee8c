"""Graph algorithms per city, with zones as nodes and the trip flows between them as edges.

Trips are first aggregated into edges. All cities are then processed together by iterative joins on the zone, so
a city of any size is distributed across all tasks. Each iteration references the previous one only once. Several
iterations therefore share one query plan, which shuffles the edges once, before the state is checkpointed and
tested for convergence.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit

from tripmill.functions.amounts import valid_distance
from tripmill.functions.picks import argmax_non_null
from tripmill.operators.grouping import count_by, union_all
from tripmill.operators.trips import filter_not_null
from tripmill.operators.zones import FLOW_KEYS
from tripmill.workspace import IterationCheckpoint, stage

DAMPING = 0.85
SCORE_TOLERANCE = 1e-11
IPF_ITERATIONS = 20

_ORIGIN_KEYS = ["city", "zone_start"]
_DESTINATION_KEYS = ["city", "zone_end"]
# A multiple of the lengths of short cycles, which `compute_zone_pagerank` relies on for fast convergence.
_PAGERANK_CHECKPOINT_INTERVAL = 12


def count_flows(trips: DataFrame) -> DataFrame:
    """Count trips per city, origin zone and destination zone, where all three are non-null."""
    return count_by(filter_not_null(trips, *FLOW_KEYS), *FLOW_KEYS)


def compute_zone_pagerank(trips: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute each zone's `arrivals` and its weighted PageRank `score` within its city.

    A random walk follows an outgoing trip with probability `damping`. Otherwise, and always from a dangling
    zone (one with no outgoing trips), it teleports to a random zone of the city.

    Scores are proportional to the expected `visits` of walks that start one per zone and stop instead of
    teleporting, so an iteration needs no city-wide sum. Iteration ends when every city's relative change in
    visits is within the tolerance.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = stage(count_flows(trips))
    out_weights = edges.groupBy(*_ORIGIN_KEYS).agg(F.sum("trip_count").alias("leaving"))
    edge_probs = edges.join(out_weights, _ORIGIN_KEYS).withColumn(
        "chance", damping * col("trip_count") / col("leaving")
    )
    transitions = stage(
        union_all(edge_probs.drop("leaving"), _build_self_loops(edges)).fillna(0)
    )

    def propagate_visits(visits: DataFrame) -> DataFrame:
        contributions = transitions.join(visits, _ORIGIN_KEYS).groupBy(
            "city", col("zone_end").alias("zone_start")
        )
        return contributions.agg(expr("1 + sum(chance * visits) AS visits"))

    checkpoint = IterationCheckpoint(trips.sparkSession)
    decay = damping**_PAGERANK_CHECKPOINT_INTERVAL
    visits = checkpoint.stage(
        transitions.select(*_ORIGIN_KEYS, lit(1.0).alias("visits")).distinct()
    )
    for batch_index in count():
        previous_visits = visits.selectExpr(*_ORIGIN_KEYS, "visits AS earlier")
        updated_visits = _iterate(
            propagate_visits, _PAGERANK_CHECKPOINT_INTERVAL, visits
        ).join(previous_visits, _ORIGIN_KEYS)
        # In closed components the error decays at a known rate, so the remainder can be extrapolated
        # (Haveliwala et al., 2003). Plain iterations in between correct the error this adds to other zones.
        extrapolation_factor = (
            decay / (1 - decay) if batch_index % 2 == 0 and decay < 1 / 3 else 0.0
        )
        delta = col("visits") - col("earlier")
        visits = checkpoint.stage(
            updated_visits.withColumns(
                {
                    "moved": F.abs(delta),
                    "visits": col("visits") + extrapolation_factor * delta,
                }
            )
        )
        city_totals = visits.groupBy("city").agg(
            F.sum("visits").alias("total"), F.sum("moved").alias("moved")
        )
        if city_totals.filter(col("moved") > SCORE_TOLERANCE * col("total")).isEmpty():
            break
    arrivals = transitions.groupBy("city", col("zone_end").alias("zone")).agg(
        F.sum("trip_count").alias("arrivals")
    )
    scores = visits.join(stage(city_totals), "city").selectExpr(
        "city", "zone_start AS zone", "visits / total AS score"
    )
    return arrivals.join(scores, ["city", "zone"])


def find_shortest_routes(trips: DataFrame) -> DataFrame:
    """Find the shortest distance and minimum hop count from each zone to every other reachable zone.

    Edges are directed and weighted by the mean valid distance of their trips. Runs Bellman-Ford from all
    zones at once, extending only the routes that improved in the previous iteration.
    """
    interzonal_trips = filter_not_null(trips, *FLOW_KEYS).filter(
        col("zone_start") != col("zone_end")
    )
    mean_distances = interzonal_trips.groupBy(*FLOW_KEYS).agg(
        avg(valid_distance()).alias("direct_km")
    )
    edges = stage(filter_not_null(mean_distances, "direct_km"))
    next_hops = stage(
        union_all(edges, _build_self_loops(edges)).selectExpr(
            "city",
            "zone_start AS zone_end",
            "zone_end AS next_zone",
            "direct_km AS km",
            "direct_km IS NULL AS stays",
        )
    )

    def relax_edges(routes: DataFrame) -> DataFrame:
        candidates = routes.join(next_hops, _DESTINATION_KEYS).filter(
            "stays OR (improved AND next_zone != zone_start)"
        )
        best_routes = candidates.groupBy(
            *_ORIGIN_KEYS, col("next_zone").alias("zone_end")
        ).agg(
            expr("min(shortest_km + coalesce(km, 0)) AS shortest_km"),
            expr("min(fewest_links + int(NOT stays)) AS fewest_links"),
            expr("min(direct_km) FILTER (WHERE stays) AS direct_km"),
            expr("min(shortest_km) FILTER (WHERE stays) AS known_km"),
            expr("min(fewest_links) FILTER (WHERE stays) AS known_links"),
        )
        improved = expr(
            "NOT (shortest_km <=> known_km AND fewest_links <=> known_links)"
        )
        return best_routes.withColumn("improved", improved).drop(
            "known_km", "known_links"
        )

    checkpoint = IterationCheckpoint(trips.sparkSession)
    routes = edges.selectExpr(
        "*", "direct_km AS shortest_km", "1 AS fewest_links", "true AS improved"
    )
    while True:
        routes = checkpoint.stage(_iterate(relax_edges, 4, routes))
        if routes.filter("improved").isEmpty():
            return routes.drop("improved")


def find_zone_catchments(trips: DataFrame) -> DataFrame:
    """Find catchments: the connected components formed by linking each zone to its `main_destination`.

    A `catchment` is labelled with its minimum zone name. Pointer jumping doubles the path length in each iteration
    and tracks the minimum zone visited. Every path ends in a cycle, whose minimum zone identifies the component.
    """
    # Include every destination zone as an origin too. A zone with no outgoing trips gets a self-loop.
    outflows = count_flows(trips).selectExpr(
        "city",
        "trip_count",
        "stack(2, zone_start, nullif(zone_end, zone_start), zone_end, NULL) AS (zone_start, zone_end)",
    )
    edges = stage(
        outflows.groupBy(*_ORIGIN_KEYS).agg(
            coalesce(argmax_non_null("zone_end"), "zone_start").alias("zone_end")
        )
    )

    def jump_pointers(paths: DataFrame) -> DataFrame:
        successors = paths.selectExpr(
            "city", "zone_start AS zone_end", "zone_end AS further", "least AS cycle"
        )
        joined = paths.drop("cycle").join(successors, _DESTINATION_KEYS)
        return joined.selectExpr(
            *_ORIGIN_KEYS,
            "further AS zone_end",
            "least(least, cycle) AS least",
            "cycle",
        )

    max_zone_count = edges.groupBy("city").count().agg(F.max("count")).first()[0] or 0
    paths = _iterate_with_checkpoints(
        jump_pointers,
        max_zone_count.bit_length() + 1,
        2,
        edges.withColumn("least", col("zone_start")),
    )
    catchments = paths.groupBy("city", "cycle").agg(
        F.min("zone_start").alias("catchment"), F.count("*").alias("catchment_zones")
    )
    members = paths.select(*_ORIGIN_KEYS, "cycle").join(
        stage(catchments), ["city", "cycle"]
    )
    return edges.join(members, _ORIGIN_KEYS).selectExpr(
        "city",
        "zone_start AS zone",
        "nullif(zone_end, zone_start) AS main_destination",
        "catchment",
        "catchment_zones",
    )


def balance_flows(
    trips: DataFrame, target_trips: DataFrame, iterations: int = IPF_ITERATIONS
) -> DataFrame:
    """Scale the origin-destination matrix of `trips` to the departures and arrivals per zone of `target_trips`.

    Each iteration fits the departures and then the arrivals (iterative proportional fitting). No cell is added,
    and cells that sum to zero stay zero. Each cell is its base count times an origin factor and a destination
    factor, and only these factors are iterated.
    """
    if iterations < 1:
        raise ValueError(f"balancing takes at least one sweep, not {iterations}")
    od_matrix = count_flows(trips).withColumnRenamed("trip_count", "base_trips")
    target_flows = count_flows(target_trips)
    for keys, target_column in (
        (_ORIGIN_KEYS, "start_target"),
        (_DESTINATION_KEYS, "end_target"),
    ):
        marginals = target_flows.groupBy(*keys).agg(
            F.sum("trip_count").alias(target_column)
        )
        od_matrix = od_matrix.join(marginals, keys, "left").fillna(0, [target_column])
    od_matrix = stage(od_matrix)

    def fit_factors(side: str, other_side: str, factors: DataFrame) -> DataFrame:
        factor_expr = f"coalesce(try_divide(max({side}_target), sum(base_trips * {other_side}_factor)), 0) AS {side}_factor"
        return (
            od_matrix.join(factors, ["city", f"zone_{other_side}"])
            .groupBy("city", f"zone_{side}")
            .agg(expr(factor_expr))
        )

    initial_factors = fit_factors(
        "start",
        "end",
        od_matrix.select(*_DESTINATION_KEYS, lit(1.0).alias("end_factor")).distinct(),
    )
    origin_factors = _iterate_with_checkpoints(
        lambda factors: fit_factors(
            "start", "end", fit_factors("end", "start", factors)
        ),
        iterations - 1,
        5,
        initial_factors,
    )
    with_factors = od_matrix.join(origin_factors, _ORIGIN_KEYS).join(
        fit_factors("end", "start", origin_factors), _DESTINATION_KEYS
    )
    return with_factors.selectExpr(
        *FLOW_KEYS,
        "base_trips",
        "base_trips * start_factor * end_factor AS balanced_trips",
    )


def _build_self_loops(edges: DataFrame) -> DataFrame:
    """Build a self-loop for every zone, so an iteration retains the zone without a second join."""
    zones = edges.selectExpr(
        "city", "explode(array(zone_start, zone_end)) AS zone_start"
    ).distinct()
    return zones.withColumn("zone_end", col("zone_start"))


def _iterate(
    step: Callable[[DataFrame], DataFrame], iterations: int, state: DataFrame
) -> DataFrame:
    for _ in range(iterations):
        state = step(state)
    return state


def _iterate_with_checkpoints(
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    checkpoint_interval: int,
    state: DataFrame,
) -> DataFrame:
    checkpoint = IterationCheckpoint(state.sparkSession)
    for completed in range(0, iterations, checkpoint_interval):
        state = checkpoint.stage(
            _iterate(step, min(checkpoint_interval, iterations - completed), state)
        )
    return state
