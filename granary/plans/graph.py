"""Route-graph jobs over the ``flights`` table.

The city graph has an edge per distinct (origin airport, origin city,
destination airport, destination city); vertices are the origin cities
(``origins``) or every city at either end (``all``).  Jobs that need a city
or a route take it as a parameter; when it is not given they use the
busiest city (most leaving edges) and the busiest two-leg route from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import graph as G
from granary.session import cut_lineage
from granary.sources.files import read_csv_columns, write_csv
from granary.sources.tables import SCHEMAS, read_table

# DuckDB: the route graph.
_GRAPH_CTE = """
edges AS (SELECT DISTINCT origin_city_name AS src, dest_city_name AS dst, origin_airport_id AS src_airport_id,
                 dest_airport_id AS dst_airport_id FROM flights),
verts AS (SELECT DISTINCT src AS id FROM edges),
all_verts AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
city AS (SELECT src AS c FROM edges GROUP BY src ORDER BY count(*) DESC, src LIMIT 1),
hop_b AS (SELECT dst AS c FROM edges WHERE src = (SELECT c FROM city) AND dst <> (SELECT c FROM city)
            AND dst IN (SELECT id FROM verts) GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
hop_c AS (SELECT dst AS c FROM edges WHERE src = (SELECT c FROM hop_b) AND dst <> (SELECT c FROM hop_b)
            AND dst <> (SELECT c FROM city) AND dst IN (SELECT id FROM verts)
          GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1),
degs AS (SELECT v AS city, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree
         FROM (SELECT src AS v, 1 AS o, 0 AS i FROM edges UNION ALL SELECT dst, 0, 1 FROM edges) GROUP BY v),
route AS (SELECT a.src_airport_id AS ab_src_airport_id, a.dst_airport_id AS ab_dst_airport_id,
                 b.src_airport_id AS bc_src_airport_id, b.dst_airport_id AS bc_dst_airport_id
          FROM edges a JOIN edges b ON a.dst = b.src
          WHERE a.src = (SELECT c FROM city) AND a.dst = (SELECT c FROM hop_b) AND b.dst = (SELECT c FROM hop_c))
"""


def _pagerank_cte(vertex_table: str, rounds: int = 10) -> str:
    """DuckDB CTEs ``pr`` (city, pagerank) with the PageRank rounds unrolled."""
    parts = [f"""
pv AS (SELECT id FROM {vertex_table}),
pe AS (SELECT src, dst FROM edges WHERE src IN (SELECT id FROM pv) AND dst IN (SELECT id FROM pv)),
pw AS (SELECT src, dst, count(*) / any_value(deg) AS w
       FROM pe JOIN (SELECT src, count(*) AS deg FROM pe GROUP BY src) d USING (src) GROUP BY src, dst),
r0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE AS r FROM pv)"""]
    for i in range(rounds):
        parts.append(f"""
r{i + 1} AS MATERIALIZED (SELECT pv.id, 0.15 + 0.85 * coalesce(s.s, 0.0) AS r FROM pv LEFT JOIN
  (SELECT pw.dst, sum(pw.w * r{i}.r) AS s FROM pw JOIN r{i} ON pw.src = r{i}.id GROUP BY pw.dst) s
  ON pv.id = s.dst)""")
    parts.append(f"""
pr AS (SELECT id AS city, r * (SELECT count(*) FROM r{rounds}) / (SELECT sum(r) FROM r{rounds}) AS pagerank
       FROM r{rounds})""")
    return ",".join(parts)


ROUTE_VERTICES_SQL = "WITH " + _GRAPH_CTE + "SELECT id FROM verts"
ROUTE_EDGES_SQL = "WITH " + _GRAPH_CTE + "SELECT src, dst, src_airport_id, dst_airport_id FROM edges"
ROUTE_GRAPH_SIZE_SQL = ("WITH " + _GRAPH_CTE +
                        "SELECT (SELECT count(*) FROM verts) AS vertices, (SELECT count(*) FROM edges) AS edges")
EDGES_AT_CITY_SQL = "WITH " + _GRAPH_CTE + """
SELECT * FROM (
  SELECT 'out' AS direction, count(*)::BIGINT AS n FROM edges WHERE src = (SELECT c FROM city)
  UNION ALL
  SELECT 'in', count(*)::BIGINT FROM edges WHERE dst = (SELECT c FROM city)) WHERE n > 0
"""
CITY_DEGREES_SQL = "WITH " + _GRAPH_CTE + "SELECT city, out_degree, in_degree FROM degs"
TOP_DEGREE_CITIES_SQL = "WITH " + _GRAPH_CTE + """
(SELECT 'in' AS direction, city, in_degree AS degree FROM degs ORDER BY in_degree DESC, city LIMIT 1)
UNION ALL
(SELECT 'out', city, out_degree FROM degs ORDER BY out_degree DESC, city LIMIT 1)
"""
TWO_HOP_PATHS_SQL = "WITH " + _GRAPH_CTE + """,
m AS (SELECT src, dst, count(*) AS m FROM edges WHERE dst IN (SELECT id FROM verts) GROUP BY src, dst)
SELECT x.src AS a, x.dst AS b, y.dst AS c, (x.m * y.m)::BIGINT AS n_paths FROM m x JOIN m y ON x.dst = y.src
"""
ROUTE_MATCHES_SQL = "WITH " + _GRAPH_CTE + "SELECT * FROM route"
CITY_PAGERANK_SQL = "WITH " + _GRAPH_CTE + "," + _pagerank_cte("verts") + "SELECT city, pagerank FROM pr"
CITY_PAGERANK_ALL_CITIES_SQL = ("WITH " + _GRAPH_CTE + "," + _pagerank_cte("all_verts") +
                                "SELECT city, pagerank FROM pr")
TOP_PAGERANK_CITIES_SQL = "WITH " + _GRAPH_CTE + "," + _pagerank_cte("verts") + """
SELECT (row_number() OVER (ORDER BY pagerank DESC, city))::INTEGER AS rank, city, pagerank
FROM pr ORDER BY pagerank DESC, city LIMIT 10
"""
FLIGHT_GRAPH_REPORT_SQL = "WITH " + _GRAPH_CTE + "," + _pagerank_cte("verts") + """
SELECT 'vertices' AS metric, NULL::VARCHAR AS subject, (SELECT count(*) FROM verts)::DOUBLE AS value
UNION ALL SELECT 'edges', NULL, (SELECT count(*) FROM edges)::DOUBLE
UNION ALL SELECT * FROM (SELECT 'out_edges', (SELECT c FROM city), count(*)::DOUBLE AS n FROM edges
                         WHERE src = (SELECT c FROM city)) WHERE n > 0
UNION ALL SELECT * FROM (SELECT 'in_edges', (SELECT c FROM city), count(*)::DOUBLE AS n FROM edges
                         WHERE dst = (SELECT c FROM city)) WHERE n > 0
UNION ALL SELECT 'route_matches', (SELECT c FROM city) || '>' || (SELECT c FROM hop_b) || '>' || (SELECT c FROM hop_c),
                 (SELECT count(*) FROM route)::DOUBLE
UNION ALL (SELECT 'top_in_degree', city, in_degree::DOUBLE FROM degs ORDER BY in_degree DESC, city LIMIT 1)
UNION ALL (SELECT 'top_out_degree', city, out_degree::DOUBLE FROM degs ORDER BY out_degree DESC, city LIMIT 1)
UNION ALL (SELECT 'pagerank', city, pagerank FROM pr ORDER BY pagerank DESC, city LIMIT 10)
"""


def flight_graph(spark: SparkSession, base_dir: str, mode: str = "origins") -> G.Graph:
    flights = read_table(spark, base_dir, "flights").select(
        "origin_airport_id", "origin_city_name", "dest_airport_id", "dest_city_name")
    return G.route_graph(flights, mode)


def route_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cities with at least one departing flight."""
    return flight_graph(spark, base_dir).vertices


def route_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct routes between cities, kept apart by airport pair."""
    return flight_graph(spark, base_dir).edges.select("src", "dst", "src_airport_id", "dst_airport_id")


def route_graph_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex and edge counts of the route graph."""
    return G.graph_size(flight_graph(spark, base_dir))


def edges_at_city(spark: SparkSession, base_dir: str, city: str | None = None) -> DataFrame:
    """Edges leaving and entering one city (default: the busiest city)."""
    g = flight_graph(spark, base_dir)
    city = city if city is not None else G.busiest_vertex(g)
    return G.edges_at_vertex(g, city if city is not None else "")


def city_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """In- and out-degree of every city."""
    return G.degrees(flight_graph(spark, base_dir))


def top_degree_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cities with the most entering and the most leaving edges."""
    return G.top_degree(flight_graph(spark, base_dir))


def two_hop_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-edge paths between vertex cities, counted per city triple."""
    return G.two_hop_paths(flight_graph(spark, base_dir))


def route_matches(spark: SparkSession, base_dir: str, route: tuple[str, str, str] | None = None) -> DataFrame:
    """Two-leg routes through three named cities (default: the busiest route)."""
    g = flight_graph(spark, base_dir)
    route = route or G.busiest_route(g) or ("", "", "")
    return G.find_route(g, *route)


def city_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of every origin city, ten rounds, reset 0.15."""
    ranks = G.pagerank(flight_graph(spark, base_dir, "origins"))
    return ranks.select(F.col("id").alias("city"), "pagerank")


def city_pagerank_all_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of every city, destination-only ones included."""
    ranks = G.pagerank(flight_graph(spark, base_dir, "all"))
    return ranks.select(F.col("id").alias("city"), "pagerank")


def top_pagerank_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten origin cities with the highest PageRank."""
    return G.top_ranked(G.pagerank(flight_graph(spark, base_dir, "origins")), 10)


def graph_report(g: G.Graph, city: str | None, route: tuple[str, str, str] | None) -> DataFrame:
    """``metric, subject, value`` rows: size, one city's edges, a route's
    matches, top degrees and the ten highest PageRanks.  Without a city or a
    route, their rows are left out.  Several statistics read the graph, so
    pass one that is checkpointed."""
    size = G.graph_size(g)
    parts = [
        size.select(F.lit("vertices").alias("metric"), F.lit(None).cast("string").alias("subject"),
                    F.col("vertices").cast("double").alias("value")),
        size.select(F.lit("edges"), F.lit(None).cast("string"), F.col("edges").cast("double")),
    ]
    if city is not None:
        at = G.edges_at_vertex(g, city)
        parts.append(at.select(F.concat(F.col("direction"), F.lit("_edges")), F.lit(city),
                               F.col("n").cast("double")))
    if route is not None:
        matches = G.find_route(g, *route).agg(F.count(F.lit(1)).cast("double").alias("n"))
        parts.append(matches.select(F.lit("route_matches"), F.lit(">".join(route)), F.col("n")))
    top = G.top_degree(g)
    parts.append(top.select(F.concat(F.lit("top_"), F.col("direction"), F.lit("_degree")), F.col("city"),
                            F.col("degree").cast("double")))
    ranked = G.top_ranked(G.pagerank(g), 10)
    parts.append(ranked.select(F.lit("pagerank"), F.col("city"), F.col("pagerank")))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def flight_graph_report(spark: SparkSession, base_dir: str, city: str | None = None,
                        route: tuple[str, str, str] | None = None) -> DataFrame:
    """Entry job: the route-graph report for one city and route (default: the busiest)."""
    g = flight_graph(spark, base_dir).checkpointed()
    return graph_report(g, city if city is not None else G.busiest_vertex(g), route or G.busiest_route(g))


def route_graph_report_for_city(spark: SparkSession, flights: str, out_dir: str, city: str | None = None,
                                route: tuple[str, str, str] | None = None) -> DataFrame:
    """Entry job: the route-graph report on a CSV file of flights, written as CSV to a new folder.

    ``flights`` has a header that names the two airport and the two city
    columns, in any order and among any others.  Without a route the first
    one by name is taken, and without a city the route's first city."""
    columns = ("origin_airport_id", "origin_city_name", "dest_airport_id", "dest_city_name")
    g = G.route_graph(read_csv_columns(spark, flights, [SCHEMAS["flights"][c] for c in columns])).checkpointed()
    route = route or G.first_route(g)
    report = cut_lineage(graph_report(g, city if city is not None else route and route[0], route))
    write_csv(report.coalesce(1), out_dir, mode="error")
    return report


def fewest_flights_from_city(spark: SparkSession, base_dir: str, city: str | None = None) -> DataFrame:
    """The fewest flights from one city (default: the first by name) to every
    other, and the number of routes that short."""
    edges = flight_graph(spark, base_dir).edges
    if city is None:
        city = edges.agg(F.min("src")).first()[0]
    found = G.fewest_legs(edges, city if city is not None else "")
    return found.select(F.col("id").alias("city"), F.col("legs").alias("flights"), "n_routes")


def city_paths_by_length(spark: SparkSession, base_dir: str, max_legs: int = 5) -> DataFrame:
    """Ways to get from any city to any city with one up to ``max_legs`` flights."""
    found = G.path_counts(flight_graph(spark, base_dir), max_legs)
    return found.select(F.col("start").alias("start_city"), F.col("end").alias("end_city"), "legs", "n_paths")
