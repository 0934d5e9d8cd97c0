import itertools
import random
from collections import Counter

import pytest

from onblocks.plans.network import communities, components, pagerank, paths
from onblocks.sources.datasets import read_dataset
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import make_df, make_records_df


def make_route_flights_df(spark, routes):
    return make_records_df(
        spark, [{"origin": origin, "dest": dest} for origin, dest in routes]
    )


def modularity(routes: list[tuple], membership: dict) -> float:
    degrees = Counter(membership[airport] for route in routes for airport in route)
    internal_edges = sum(
        membership[origin] == membership[dest] for origin, dest in routes
    )
    return internal_edges / len(routes) - sum(
        (degree / 2 / len(routes)) ** 2 for degree in degrees.values()
    )


def greedy_modularity_communities(routes: list[tuple]) -> dict:
    membership, weights = {
        airport: airport for route in routes for airport in route
    }, Counter(routes)
    while True:
        degrees, pair_weights = Counter(), Counter()
        for (origin, dest), flights in weights.items():
            degrees[membership[origin]] += flights
            degrees[membership[dest]] += flights
            pair_weights[
                min(membership[origin], membership[dest]),
                max(membership[origin], membership[dest]),
            ] += flights
        gains = [
            (2 * len(routes) * flights - degrees[a] * degrees[b], a, b)
            for (a, b), flights in pair_weights.items()
            if a != b
        ]
        gain, target, source = max(gains, default=(0, None, None))
        if gain <= 0:
            return membership
        membership = {
            airport: target if community == source else community
            for airport, community in membership.items()
        }


def test_pagerank_redistributes_dangling_node_score(spark):
    a = b = c = 1 / 3
    for _ in range(20):
        a, b, c = (
            0.05 + 0.85 * (incoming + c / 3) for incoming in (b, a * 3 / 4, a / 4)
        )
    records = make_route_flights_df(spark, ["AB", "AB", "AB", "AC", "BA", "CC"])
    assert_same_rows(
        collect_sorted_rows(pagerank.pagerank(records)),
        [("A", 4, a), ("B", 1, b), ("C", 0, c)],
    )


def test_paths_have_no_limit_on_legs(spark):
    chain = ["ORD", *(f"S{number:02d}" for number in range(1, 26))]
    records = make_route_flights_df(spark, itertools.pairwise(chain))
    expected = [
        (a, b, j - i) for (i, a), (j, b) in itertools.combinations(enumerate(chain), 2)
    ]
    assert collect_sorted_rows(paths.compute_min_legs(records)) == expected
    assert collect_sorted_rows(paths.find_least_delay_paths(records))[-1] == (
        "S25",
        0,
        25,
        "S24",
    )


def test_least_delay_paths_break_cost_ties_by_legs_then_airport_code(spark):
    costs = {
        ("ORD", "X"): 9,
        ("ORD", "B"): 1,
        ("ORD", "A"): 2,
        ("A", "X"): 1,
        ("B", "X"): 2,
        ("B", "A"): 1,
    }
    records = make_records_df(
        spark,
        [
            {"origin": a, "dest": b, "arr_delay_minutes": c}
            for (a, b), c in costs.items()
        ],
    )
    assert collect_sorted_rows(paths.find_least_delay_paths(records)) == [
        ("A", 2, 1, "ORD"),
        ("B", 1, 1, "ORD"),
        ("X", 3, 2, "A"),
    ]


def test_earliest_arrival_prefers_slower_path_with_fewer_legs_to_same_connection(spark):
    legs = [
        ("ORD", "A", "0600", 30),
        ("A", "B", "0700", 30),
        ("ORD", "B", "0800", 60),
        ("B", "C", "0930", 30),
    ]
    records = make_records_df(
        spark,
        [
            dict(zip(("origin", "dest", "crs_dep_time", "crs_elapsed_time"), x))
            for x in legs
        ],
    )
    airports = make_df(
        spark,
        "airports",
        [{"airport": code, "utc_offset_minutes": 0} for code in ("ORD", "A", "B")],
    )
    arrivals = collect_sorted_rows(paths.find_earliest_arrivals(records, airports))
    assert [
        (code, f"{arrival_time:%H%M}", num_legs)
        for _, code, arrival_time, num_legs in arrivals
    ] == [
        ("A", "0630", 1),
        ("B", "0730", 2),
        ("C", "1000", 2),
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_is_one_connected_component(spark, shuffled):
    chain = [f"S{number:03d}" for number in range(500)]
    if shuffled:
        random.Random(0).shuffle(chain)
    result = components.find_monthly_components(
        make_route_flights_df(
            spark, [*itertools.pairwise(chain), ("X", "X"), ("Z", "Y")]
        )
    )
    assert Counter(row[-2:] for row in collect_sorted_rows(result)) == {
        ("S000", 500): 500,
        ("X", 1): 1,
        ("Y", 2): 2,
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_community_modularity_is_comparable_to_greedy_baseline(spark, request, folder):
    records = read_dataset(spark, request.getfixturevalue(folder), "flight_records")
    routes = collect_sorted_rows(
        records.where("cancelled = '0.00' AND origin != dest").select("origin", "dest")
    )
    result = collect_sorted_rows(communities.detect_communities(records))
    membership = {airport: community for airport, _, community in result}

    assert {airport: flights for airport, flights, _ in result} == Counter(
        itertools.chain(*routes)
    )
    assert all(
        membership[community] == community <= airport
        for airport, community in membership.items()
    )
    assert (
        modularity(routes, membership)
        >= modularity(routes, greedy_modularity_communities(routes)) - 0.03
    )
    assert (
        collect_sorted_rows(communities.detect_communities(records.repartition(3)))
        == result
    )


def test_cliques_and_disconnected_components_form_separate_communities(spark):
    cliques = [
        route
        for members in ("abcd", "efgh")
        for route in itertools.combinations(members, 2)
    ]
    result = communities.detect_communities(
        make_route_flights_df(spark, [*cliques * 3, ("d", "e"), ("y", "x")])
    )
    assert "".join(row[2] for row in collect_sorted_rows(result)) == "aaaaeeeexx"


def test_large_graph_communities_merge_over_many_passes(spark):
    routes = list(itertools.pairwise(f"S{number:05d}" for number in range(20000)))
    result = communities.detect_communities(make_route_flights_df(spark, routes))
    # Splitting a chain of n airports into equal-sized communities gives a maximum modularity of about 1 - 2 / sqrt(n).
    assert (
        modularity(
            routes,
            {
                airport: community
                for airport, _, community in collect_sorted_rows(result)
            },
        )
        > 0.986 - 0.03
    )
