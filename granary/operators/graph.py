"""Route-graph analytics as DataFrame code: vertices, multi-edges, degrees,
two-hop motifs, named routes and fixed-iteration PageRank.

A graph is a vertex frame (``id``) and an edge frame (``src``, ``dst`` plus
attributes).  Edges are the distinct attribute rows, so parallel edges and
self-loops survive.  Nothing is collected: every statistic is an aggregate,
motifs are equi-joins on the shared vertex after pre-aggregating parallel
edges, and PageRank is an iterated join + ``groupBy`` with the weighted edge
table partitioned once and lineage cut by checkpoints.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.session import cut_lineage


EDGES_PER_PART = 100_000  # leaving edges of one vertex that a single task may hold


@dataclass
class Graph:
    vertices: DataFrame   # id
    edges: DataFrame      # src, dst, attributes

    def checkpointed(self) -> "Graph":
        """The same graph with both frames written once to the checkpoint folder,
        for jobs that compute several statistics: the source table is then
        scanned and de-duplicated once instead of once per statistic."""
        return Graph(cut_lineage(self.vertices), cut_lineage(self.edges))


def graph_edges(df: DataFrame, src: str, dst: str, attrs: dict[str, str] | None = None) -> DataFrame:
    """Distinct edge rows ``src, dst, <attrs>``; ``attrs`` maps output name to input column.
    Distinct attribute rows are separate (parallel) edges."""
    attrs = attrs or {}
    cols = [F.col(src).alias("src"), F.col(dst).alias("dst")] + [F.col(c).alias(n) for n, c in attrs.items()]
    return df.select(*cols).distinct()


def graph_vertices(edges: DataFrame, mode: str = "origins") -> DataFrame:
    """``id``: distinct edge sources (``origins``) or distinct ends of any edge (``all``)."""
    if mode == "origins":
        return edges.select(F.col("src").alias("id")).distinct()
    if mode == "all":
        return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    raise ValueError(f"unknown vertex mode {mode!r}")


def route_graph(flights: DataFrame, mode: str = "origins") -> Graph:
    """City graph of a flight table: an edge per distinct (origin airport,
    origin city, destination airport, destination city)."""
    edges = graph_edges(flights, "origin_city_name", "dest_city_name",
                        {"src_airport_id": "origin_airport_id", "dst_airport_id": "dest_airport_id"})
    return Graph(graph_vertices(edges, mode), edges)


def graph_size(g: Graph) -> DataFrame:
    """``vertices, edges`` in one pass over both frames (no join)."""
    tagged = (g.vertices.select(F.lit(True).alias("is_vertex"))
              .unionByName(g.edges.select(F.lit(False).alias("is_vertex"))))
    return tagged.agg(F.count_if(F.col("is_vertex")).alias("vertices"),
                      F.count_if(~F.col("is_vertex")).alias("edges"))


def edges_at_vertex(g: Graph, vertex: str) -> DataFrame:
    """``direction, n``: edges leaving (``out``) and entering (``in``) one vertex;
    a direction without edges gives no row, a loop counts in both."""
    e = g.edges.where((F.col("src") == vertex) | (F.col("dst") == vertex))
    counts = e.agg(F.count_if(F.col("src") == vertex).alias("out"), F.count_if(F.col("dst") == vertex).alias("in"))
    rows = counts.select(F.explode(F.array(
        F.struct(F.lit("out").alias("direction"), F.col("out").alias("n")),
        F.struct(F.lit("in").alias("direction"), F.col("in").alias("n")))).alias("r")).select("r.*")
    return rows.where(F.col("n") > 0)


def degrees(g: Graph, name: str = "city") -> DataFrame:
    """``name, out_degree, in_degree`` for every end of some edge (0 when none).
    Each edge is exploded into its two ends and summed in one aggregation."""
    ends = g.edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("v"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("v"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("e")).select("e.*")
    return ends.groupBy(F.col("v").alias(name)).agg(F.sum("o").cast("long").alias("out_degree"),
                                                   F.sum("i").cast("long").alias("in_degree"))


def top_degree(g: Graph, name: str = "city") -> DataFrame:
    """``direction, name, degree``: the vertex of highest in- and of highest
    out-degree, ties by name ascending; one aggregate, no sort."""
    d = degrees(g, name)
    best_in = F.min(F.struct((-F.col("in_degree")).alias("k"), F.col(name).alias("c"), F.col("in_degree").alias("d")))
    best_out = F.min(F.struct((-F.col("out_degree")).alias("k"), F.col(name).alias("c"),
                              F.col("out_degree").alias("d")))
    picked = d.agg(best_in.alias("i"), best_out.alias("o"))
    return picked.select(F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("i.c").alias(name), F.col("i.d").alias("degree")),
        F.struct(F.lit("out").alias("direction"), F.col("o.c").alias(name), F.col("o.d").alias("degree")),
    )).alias("r")).select("r.*").where(F.col(name).isNotNull())


def _edges_between_vertices(g: Graph) -> DataFrame:
    v = g.vertices.select("id")
    e = g.edges.join(v.withColumnRenamed("id", "src"), "src", "left_semi")
    return e.join(v.withColumnRenamed("id", "dst"), "dst", "left_semi")


def two_hop_paths(g: Graph) -> DataFrame:
    """``a, b, c, n_paths``: ordered edge pairs a->b, b->c with all three ends vertices.

    Parallel edges are first collapsed into multiplicities, so the join on
    ``b`` emits each distinct city triple once with ``n_paths = m(a,b) * m(b,c)``.
    """
    e = _edges_between_vertices(g)
    mult = e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    first = mult.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("m").alias("m1"))
    second = mult.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("m").alias("m2"))
    return first.join(second, "b").select("a", "b", "c", (F.col("m1") * F.col("m2")).alias("n_paths"))


def find_route(g: Graph, a: str, b: str, c: str, attrs: Sequence[str] = ("src_airport_id", "dst_airport_id"),
               prefixes: Sequence[str] = ("ab", "bc")) -> DataFrame:
    """Every pair of edges a->b then b->c, with each edge's attributes, when all
    three cities are vertices.  Each leg is filtered before the join."""
    v = g.vertices.where(F.col("id").isin(a, b, c)).select("id")
    e1 = g.edges.where((F.col("src") == a) & (F.col("dst") == b))
    e2 = g.edges.where((F.col("src") == b) & (F.col("dst") == c))
    e2 = e2.join(v.withColumnRenamed("id", "src"), "src", "left_semi")
    e2 = e2.join(v.withColumnRenamed("id", "dst"), "dst", "left_semi")
    e1 = e1.join(v.withColumnRenamed("id", "src"), "src", "left_semi")
    left = e1.select(F.col("dst").alias("_mid"), *[F.col(x).alias(f"{prefixes[0]}_{x}") for x in attrs])
    right = e2.select(F.col("src").alias("_mid"), *[F.col(x).alias(f"{prefixes[1]}_{x}") for x in attrs])
    return left.join(right, "_mid").drop("_mid")


def pagerank(g: Graph, reset: float = 0.15, iterations: int = 10, checkpoint_every: int = 2,
             partitions: int | None = None, edges_per_part: int = EDGES_PER_PART) -> DataFrame:
    """``id, pagerank`` by the fixed-iteration recurrence

        r0(v) = 1;  r(i+1)(v) = reset + (1 - reset) * sum over edges u->v of r_i(u) / outdeg(u)

    over the edges with both ends vertices (parallel edges and loops count),
    then scaled so ranks sum to the vertex count.

    Parallel edges are collapsed into weights once and persisted by source.  A
    source with many destinations has its edges dealt over several parts, one
    per ``EDGES_PER_PART``, and its rank is repeated for each part, so no task
    holds all the edges of a hub.  Each round shuffles the ranks and the
    per-destination sums, never the edges.  Lineage is cut with a reliable
    checkpoint every ``checkpoint_every`` rounds.
    """
    spark = g.vertices.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = cut_lineage(_edges_between_vertices(g).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")))
    sources = links.groupBy("src").agg(
        F.sum("m").alias("deg"), (F.floor(F.count(F.lit(1)) / edges_per_part) + 1).cast("int").alias("parts"))
    weights = (links.join(sources, "src")
               .select("src", F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part"), "dst",
                       (F.col("m") / F.col("deg")).alias("w"))
               .repartition(parts, "src", "part").persist(StorageLevel.MEMORY_AND_DISK))
    v = (g.vertices.select("id").distinct().join(sources.select(F.col("src").alias("id"), "parts"), "id", "left")
         .repartition(parts, "id").persist(StorageLevel.MEMORY_AND_DISK))
    ranks = v.select("id", "parts", F.lit(1.0).alias("r"))
    try:
        for i in range(iterations):
            # A vertex without leaving edges has no parts and sends nothing.
            sent = ranks.where(F.col("parts").isNotNull()).select(
                F.col("id").alias("src"), "r", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
            sums = (weights.join(sent, ["src", "part"])
                    .groupBy("dst").agg(F.sum(F.col("w") * F.col("r")).alias("s")))
            ranks = (v.join(sums, v.id == sums.dst, "left")
                     .select("id", "parts", (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("s"), F.lit(0.0)))
                             .alias("r")))
            if (i + 1) % checkpoint_every == 0 or i + 1 == iterations:
                ranks = cut_lineage(ranks)
        stats = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("r").alias("total")).first()
    finally:
        weights.unpersist()
        v.unpersist()
    if not stats["n"]:
        return ranks.select("id", F.col("r").alias("pagerank"))
    scale = float(stats["n"]) / float(stats["total"])
    return ranks.select("id", (F.col("r") * F.lit(scale)).alias("pagerank"))


def top_ranked(ranks: DataFrame, k: int = 10, name: str = "city") -> DataFrame:
    """``rank, name, pagerank`` of the ``k`` highest ranks, ties by name."""
    top = ranks.orderBy(F.col("pagerank").desc(), F.col("id").asc()).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("pagerank").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col("id").alias(name), "pagerank")


def path_counts(g: Graph, max_legs: int) -> DataFrame:
    """``start, end, legs, n_paths``: paths of 1 to ``max_legs`` edges between vertices.

    A path may repeat vertices and edges; parallel edges make separate paths.
    Paths of k edges are those of k - 1 edges joined with the edge table on
    the vertex where they end, summed per pair of ends, so a round handles
    pairs of vertices and never single paths.
    """
    if max_legs < 1:
        raise ValueError("max_legs must be at least 1")
    single = cut_lineage(_edges_between_vertices(g).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")))
    step = single.select(F.col("src").alias("end"), F.col("dst").alias("next"), "m")
    last = single.select(F.col("src").alias("start"), F.col("dst").alias("end"), F.col("m").alias("n_paths"))
    found = last.withColumn("legs", F.lit(1))
    for legs in range(2, max_legs + 1):
        last = cut_lineage(last.join(step, "end").groupBy("start", F.col("next").alias("end"))
                           .agg(F.sum(F.col("n_paths") * F.col("m")).alias("n_paths")))
        found = found.unionByName(last.withColumn("legs", F.lit(legs)))
    return found.select("start", "end", "legs", "n_paths")


def fewest_legs(edges: DataFrame, start: str) -> DataFrame:
    """``id, legs, n_routes``: the fewest edges from ``start`` to every vertex
    that can be reached, and the number of vertex sequences that short.

    Parallel edges count as one.  Each round joins the vertices found in the
    round before with their edges, adds up the routes per destination and
    keeps the destinations not seen before.  There are as many rounds as legs
    to the farthest vertex.  A start without edges gives no row.
    """
    legs = cut_lineage(edges.select("src", "dst").where("src is not null and dst is not null and src != dst").distinct())
    begins = edges.where((F.col("src") == start) | (F.col("dst") == start)).limit(1)
    last = cut_lineage(begins.select(F.lit(start).alias("id"), F.lit(0).alias("legs"),
                                     F.lit(1).cast("long").alias("n_routes")))
    found = last
    while not last.isEmpty():
        reached = last.join(legs, F.col("id") == F.col("src")).groupBy("dst").agg(
            (F.first("legs") + 1).alias("legs"), F.sum("n_routes").alias("n_routes"))
        last = cut_lineage(reached.withColumnRenamed("dst", "id").join(found.select("id"), "id", "left_anti"))
        found = found.union(last)
    return found


def first_route(g: Graph) -> tuple[str, str, str] | None:
    """The first three different vertices A, B, C in ascending order with edges A->B and B->C."""
    e = _edges_between_vertices(g).select("src", "dst").where("src != dst").distinct()
    # Of the ways on from B only the two smallest can matter: A itself may be one.
    onward = e.groupBy(F.col("src").alias("b")).agg(F.min("dst").alias("c"))
    other = (e.join(onward, F.col("src") == F.col("b")).where("dst != c")
             .groupBy("b").agg(F.min("dst").alias("other")))
    legs = e.select(F.col("src").alias("a"), F.col("dst").alias("b")).join(onward, "b").join(other, "b", "left")
    c = F.when(F.col("c") != F.col("a"), F.col("c")).otherwise(F.col("other"))
    row = legs.select("a", "b", c.alias("c")).where("c is not null").agg(F.min(F.struct("a", "b", "c")).alias("r")).first()
    return None if row["r"] is None else tuple(row["r"])


def busiest_vertex(g: Graph) -> str | None:
    """The vertex with the most leaving edges (ties by name)."""
    row = (g.edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("src").alias("c"))).alias("m")).first())
    return None if row is None or row["m"] is None else row["m"]["c"]


def busiest_route(g: Graph) -> tuple[str, str, str] | None:
    """A default two-leg route: the busiest vertex A, its most-served other
    vertex B, and B's most-served vertex C other than A and B (ties by name)."""
    a = busiest_vertex(g)
    if a is None:
        return None
    vertices = g.vertices.select("id")

    def next_hop(frm: str, exclude: Sequence[str]) -> str | None:
        cand = (g.edges.where((F.col("src") == frm) & ~F.col("dst").isin(list(exclude)))
                .join(vertices.withColumnRenamed("id", "dst"), "dst", "left_semi")
                .groupBy("dst").agg(F.count(F.lit(1)).alias("n")))
        row = cand.agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("dst").alias("c"))).alias("m")).first()
        return None if row is None or row["m"] is None else row["m"]["c"]

    b = next_hop(a, [a])
    if b is None:
        return None
    c = next_hop(b, [a, b])
    return None if c is None else (a, b, c)
