"""Graph operators on small hand-built flight tables with known answers."""

from __future__ import annotations

import pytest

from granary.operators import graph as G

# Invented flight rows: airport ids and one-letter city names.
FLIGHTS = [(1, "A", 2, "B"), (1, "A", 2, "B"), (5, "A", 2, "B"), (2, "B", 1, "A"),
           (2, "B", 3, "C"), (3, "C", 1, "A"), (3, "C", 4, "D")]
SCHEMA = "origin_airport_id long, origin_city_name string, dest_airport_id long, dest_city_name string"


@pytest.fixture
def flights(spark):
    return spark.createDataFrame(FLIGHTS, SCHEMA)


def test_size_and_degrees(flights):
    g = G.route_graph(flights)
    assert G.graph_size(g).first().asDict() == {"vertices": 3, "edges": 6}
    d = {r["city"]: (r["out_degree"], r["in_degree"]) for r in G.degrees(g).collect()}
    assert d == {"A": (2, 2), "B": (2, 2), "C": (2, 1), "D": (0, 1)}
    assert {(r.direction, r.n) for r in G.edges_at_vertex(g, "D").collect()} == {("in", 1)}


def test_route_and_paths(flights):
    g = G.route_graph(flights)
    assert G.find_route(g, "A", "B", "C").count() == 2
    assert sum(r.n_paths for r in G.two_hop_paths(g).collect()) == 9
    g_all = G.route_graph(flights, "all")
    assert sum(r.n_paths for r in G.two_hop_paths(g_all).collect()) == 10


@pytest.mark.parametrize("mode,expected", [
    ("origins", {"A": 1.190011, "B": 1.166739, "C": 0.643249}),
    ("all", {"A": 1.204625, "B": 1.313384, "C": 0.842806, "D": 0.639184}),
])
def test_pagerank_fixture(flights, mode, expected):
    ranks = {r["id"]: round(r["pagerank"], 6) for r in G.pagerank(G.route_graph(flights, mode)).collect()}
    assert ranks == expected
    assert abs(sum(ranks.values()) - len(expected)) < 1e-5


def test_pagerank_matches_graphx_case(spark):
    # A parallel edge, a self-loop, a source and a sink, in mode "all".
    edges = [(1, "1", 1, "2"), (2, "1", 1, "2"), (3, "2", 1, "1"), (4, "2", 1, "3"), (5, "4", 1, "1"),
             (6, "4", 1, "4")]
    df = spark.createDataFrame(edges, SCHEMA)
    ranks = {r["id"]: round(r["pagerank"], 6) for r in G.pagerank(G.route_graph(df, "all")).collect()}
    assert ranks == {"1": 1.162242, "2": 1.33742, "3": 0.912025, "4": 0.588313}


def test_pagerank_against_python_model(spark):
    import random

    rng = random.Random(7)
    rows = [(i, f"v{rng.randrange(12)}", i, f"v{rng.randrange(12)}") for i in range(60)]
    df = spark.createDataFrame(rows, SCHEMA)
    g = G.route_graph(df, "all")
    got = {r["id"]: r["pagerank"] for r in G.pagerank(g, checkpoint_every=3).collect()}
    edges = {(s, d, a) for a, s, _, d in rows}
    verts = {s for s, _, _ in edges} | {d for _, d, _ in edges}
    out = {v: sum(1 for s, _, _ in edges if s == v) for v in verts}
    r = {v: 1.0 for v in verts}
    for _ in range(10):
        r = {v: 0.15 + 0.85 * sum(r[s] / out[s] for s, d, _ in edges if d == v) for v in verts}
    scale = len(verts) / sum(r.values())
    for v in verts:
        assert abs(got[v] - r[v] * scale) < 1e-9


def test_pagerank_is_the_same_when_hub_edges_are_dealt_over_parts(spark):
    hub = [("hub", f"c{i}") for i in range(40)] + [(f"c{i}", "hub") for i in range(0, 40, 3)] + [("hub", "end")]
    edges = spark.createDataFrame(hub, "src string, dst string")
    graph = G.Graph(G.graph_vertices(edges, "all"), edges)
    whole = {r.id: r.pagerank for r in G.pagerank(graph).collect()}
    dealt = {r.id: r.pagerank for r in G.pagerank(graph, edges_per_part=4).collect()}
    assert len(whole) == 42 and whole.keys() == dealt.keys()
    assert all(abs(whole[v] - dealt[v]) < 1e-9 for v in whole)


# Invented edges: a hub, parallel edges, loops, a city only flown to and an island.
WEB = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "a"), ("d", "d"), ("d", "e"), ("b", "b"),
       ("e", "f"), ("c", "e"), ("x", "y"), ("y", "x"), ("f", "end")]


@pytest.fixture
def web(spark):
    rows = [(i, a, i, b) for i, (a, b) in enumerate(WEB)]
    return G.route_graph(spark.createDataFrame(rows, SCHEMA))


@pytest.mark.parametrize("start", ["a", "x", "end", "nowhere"])
def test_fewest_legs_matches_a_plain_search(web, start):
    cities = {c for edge in WEB for c in edge}
    level, want = ({start: 1} if start in cities else {}), {}
    while level:
        want |= {city: (len({n for n, _ in want.values()}), routes) for city, routes in level.items()}
        onward = {}
        for city, routes in level.items():
            for to in {b for a, b in WEB if a == city} - want.keys():
                onward[to] = onward.get(to, 0) + routes
        level = onward
    assert {r.id: (r.legs, r.n_routes) for r in G.fewest_legs(web.edges, start).collect()} == want


def test_path_counts_match_walking_every_edge(web):
    vertices = {a for a, _ in WEB}
    edges = [e for e in WEB if e[1] in vertices]
    want, paths = {}, [(a, b) for a, b in edges]
    for legs in range(1, 6):
        for a, b in paths:
            want[a, b, legs] = want.get((a, b, legs), 0) + 1
        paths = [(a, d) for a, b in paths for c, d in edges if b == c]
    got = {(r.start, r.end, r.legs): r.n_paths for r in G.path_counts(web, 5).collect()}
    assert got == want
    two = G.two_hop_paths(web).groupBy("a", "c").sum("n_paths").collect()
    assert {(a, c, 2): n for a, c, n in two} == {k: n for k, n in want.items() if k[2] == 2}
    with pytest.raises(ValueError):
        G.path_counts(web, 0)


def test_first_route_is_the_smallest_of_three_different_cities(spark, web):
    assert G.first_route(web) == ("a", "b", "d")
    # From "b" the smallest way on leads back to "a".
    rows = [(1, "a", 1, "b"), (1, "b", 1, "a"), (1, "b", 1, "z"), (1, "z", 1, "z")]
    assert G.first_route(G.route_graph(spark.createDataFrame(rows, SCHEMA))) == ("a", "b", "z")
    assert G.first_route(G.route_graph(spark.createDataFrame(rows[:2], SCHEMA))) is None
    assert G.first_route(G.route_graph(spark.createDataFrame([], SCHEMA))) is None
