"""Tests for the per-city graph operators against pure-Python reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests.compare import assert_rows_equal
from tests.samples import NAN, create_df, read_rows, make_trip
from tripmill.operators import network
from tripmill.operators.zones import FLOW_KEYS
from tripmill.queries import zones


def generate_trips(seed: int) -> list[dict]:
    rng = random.Random(seed)
    zone_names = ["", "a", "B", "c", "d", "e", "é", "\uffee", "😀", None]
    edges = [
        ("tangle", rng.choice(zone_names), rng.choice(zone_names)) for _ in range(45)
    ]
    edges += [
        ("tangle", "a", "dead end"),
        ("tangle", "alone", "alone"),
        ("tangle", "x", "y"),
        ("tangle", "y", "x"),
    ]
    edges += [("ring", f"r{index}", f"r{(index + 1) % 5}") for index in range(5)]
    edges += [("ring", "m", "n"), ("ring", "n", "r3"), ("ring", "a", "m")]
    edges += [
        ("", "a", "b"),
        ("", "b", "c"),
        ("", "a", "c"),
        ("solo", "a", "a"),
        (None, "a", "b"),
    ]
    edges += [("pair\0", "a\0b", "a\0c")]
    rows = [
        make_trip(
            0, **dict(zip(FLOW_KEYS, edge, strict=True)), distance_km=rng.uniform(1, 30)
        )
        for edge in edges
    ]
    boundary_distances = [0.4, 0.5, 50.0, 51.0, NAN, None]
    return rows + [
        {**row, "distance_km": rng.choice(boundary_distances)}
        for row in rng.sample(rows, 30)
    ]


def group_edges_by_city(
    rows: list[dict],
) -> dict[str, dict[tuple[str, str], list[float]]]:
    edges_by_city = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if None not in (row["city"], row["zone_start"], row["zone_end"]):
            edges_by_city[row["city"]][row["zone_start"], row["zone_end"]].append(
                row["distance_km"]
            )
    return edges_by_city


def expected_pagerank(rows: list[dict], damping: float) -> list[tuple]:
    expected = []
    for city, edges in group_edges_by_city(rows).items():
        out_degree, in_degree = Counter(), Counter()
        for (start, end), trips in edges.items():
            out_degree[start] += len(trips)
            in_degree[end] += len(trips)
        nodes = {*out_degree, *in_degree}
        scores = dict.fromkeys(nodes, 1 / len(nodes))
        for _ in range(200):
            teleport_mass = sum(
                score * (1 - damping if out_degree[zone] else 1)
                for zone, score in scores.items()
            )
            next_scores = dict.fromkeys(nodes, teleport_mass / len(nodes))
            for (start, end), trips in edges.items():
                next_scores[end] += (
                    scores[start] * damping * len(trips) / out_degree[start]
                )
            scores = next_scores
        expected += [
            (city, zone, in_degree[zone], score) for zone, score in scores.items()
        ]
    return expected


def dijkstra(weights: dict[tuple[str, str], float], origin: str) -> dict[str, float]:
    distances, queue = {}, [(0, origin)]
    while queue:
        cost, zone = heapq.heappop(queue)
        if zone not in distances:
            distances[zone] = cost
            for (start, end), weight in weights.items():
                if start == zone:
                    heapq.heappush(queue, (cost + weight, end))
    return distances


def expected_shortest_routes(rows: list[dict]) -> list[tuple]:
    expected = []
    valid_rows = [
        row
        for row in rows
        if 0.5 <= (row["distance_km"] or 0) <= 50
        and row["zone_start"] != row["zone_end"]
    ]
    for city, edges in group_edges_by_city(valid_rows).items():
        weights = {edge: fmean(distances) for edge, distances in edges.items()}
        for origin in {start for start, _ in edges}:
            km = dijkstra(weights, origin)
            hops = dijkstra(dict.fromkeys(weights, 1), origin)
            for end in km.keys() - {origin}:
                expected.append(
                    (city, origin, end, km[end], hops[end], weights.get((origin, end)))
                )
    return expected


def expected_catchments(rows: list[dict]) -> list[tuple]:
    expected = []
    for city, edges in group_edges_by_city(rows).items():
        components = {zone: {zone} for edge in edges for zone in edge}
        top_destinations = {}
        for start, end in sorted(edges, key=lambda edge: (-len(edges[edge]), edge[1])):
            if start != end and start not in top_destinations:
                top_destinations[start] = end
                merged = components[start] | components[end]
                components.update(dict.fromkeys(merged, merged))
        expected += [
            (city, zone, top_destinations.get(zone), min(component), len(component))
            for zone, component in components.items()
        ]
    return expected


def expected_fitted_flows(
    rows: list[dict], recent_rows: list[dict], iterations: int
) -> list[tuple]:
    expected = []
    recent_edges = group_edges_by_city(recent_rows)
    for city, edges in group_edges_by_city(rows).items():
        flows = {edge: float(len(trips)) for edge, trips in edges.items()}
        for axis in (0, 1) * iterations:
            marginals, targets = Counter(), Counter()
            for edge, value in flows.items():
                marginals[edge[axis]] += value
            for edge, trips in recent_edges[city].items():
                targets[edge[axis]] += len(trips)
            flows = {
                edge: value and value * targets[edge[axis]] / marginals[edge[axis]]
                for edge, value in flows.items()
            }
        expected += [
            (city, *edge, len(edges[edge]), value) for edge, value in flows.items()
        ]
    return expected


@pytest.mark.parametrize("damping", [0.0, network.DAMPING])
def test_pagerank_matches_reference(spark, as_if_large, damping):
    rows = generate_trips(1)
    assert_rows_equal(
        network.compute_zone_pagerank(create_df(spark, rows), damping),
        expected_pagerank(rows, damping),
    )


def test_shortest_routes_match_reference(spark, as_if_large):
    rows = generate_trips(2)
    assert_rows_equal(
        network.find_shortest_routes(create_df(spark, rows)),
        expected_shortest_routes(rows),
    )


def test_catchments_match_reference(spark, either_size):
    chain = [
        make_trip(
            0, city="chain", zone_start=f"z{index:02}", zone_end=f"z{index + 1:02}"
        )
        for index in range(31)
    ]
    rows = generate_trips(3) + chain
    assert_rows_equal(
        network.find_zone_catchments(create_df(spark, rows)), expected_catchments(rows)
    )


@pytest.mark.parametrize("sweeps", [1, network.IPF_ITERATIONS])
def test_flow_balancing_matches_reference(spark, as_if_large, sweeps):
    rows = generate_trips(4)
    recent_rows = generate_trips(5)[::3]
    balanced_df = network.balance_flows(
        create_df(spark, rows), create_df(spark, recent_rows), sweeps
    )
    assert_rows_equal(balanced_df, expected_fitted_flows(rows, recent_rows, sweeps))


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_catalogue_queries_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    trip_rows = read_rows(data_dir, "trips")
    feed_rows = read_rows(data_dir, "trip_feed")
    assert_rows_equal(
        zones.zone_importance(spark, data_dir), expected_pagerank(trip_rows, 0.85)
    )
    assert_rows_equal(
        zones.zone_shortest_routes(spark, data_dir), expected_shortest_routes(trip_rows)
    )
    assert_rows_equal(
        zones.flow_matrix_balancing(spark, data_dir),
        expected_fitted_flows(trip_rows, feed_rows, 20),
    )
