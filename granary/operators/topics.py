"""Topic modelling over comma clauses: clause documents, a vocabulary without
the most frequent terms, count vectors and LDA by expectation-maximisation.

The vocabulary is ranked with an exact distributed numbering
(``granary.operators.ranking``), and count vectors, long or sparse, are an
equi-join to it, so the term list stays distributed whatever its size.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.text import split_clauses, tokenize_alpha
from granary.operators.ranking import sequence_within_groups
from granary.session import cut_lineage, fresh_work_dir, run_concurrently


def clause_documents(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("side", "tweet_id"),
                     min_len: int = 4) -> DataFrame:
    """One row per comma clause of each input row: ``keep, _row, clause_no, tokens``.

    ``_row`` identifies the input row, so repeated rows stay separate documents.
    """
    rows = df.select(*keep, text).withColumn("_row", F.monotonically_increasing_id())
    clauses = rows.select(*keep, "_row", F.posexplode(split_clauses(text)).alias("clause_no", "clause"))
    return clauses.select(*keep, "_row", F.col("clause_no").cast("int"),
                          tokenize_alpha("clause", min_len).alias("tokens"))


def build_vocabulary(docs: DataFrame, group: str = "side", drop_top: int = 20) -> DataFrame:
    """``group, term, term_id, term_count``: terms ranked by count (ties by term),
    the first ``drop_top`` of each group dropped and the rest numbered from 0."""
    counts = (docs.select(group, F.explode("tokens").alias("term"))
              .groupBy(group, "term").agg(F.count(F.lit(1)).alias("term_count")))
    ranked = sequence_within_groups(counts, [group], [F.col("term_count").desc(), F.col("term").asc()], "_rank")
    return (ranked.where(F.col("_rank") >= drop_top)
            .select(group, "term", (F.col("_rank") - drop_top).cast("int").alias("term_id"), "term_count"))


def count_vectors_long(docs: DataFrame, vocab: DataFrame, group: str = "side",
                       keep: tuple[str, ...] = ("tweet_id",)) -> DataFrame:
    """``group, keep, clause_no, term_id, count`` for every vocabulary term present in a clause."""
    occ = docs.select(group, *keep, "_row", "clause_no", F.explode("tokens").alias("term"))
    joined = occ.join(vocab.select(group, "term", "term_id"), [group, "term"])
    return (joined.groupBy(group, *keep, "_row", "clause_no", "term_id").agg(F.count(F.lit(1)).alias("count"))
            .drop("_row"))


def count_vectors(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``features``: one sparse count vector per clause document over a vocabulary
    (``term, term_id`` numbered from 0).

    Tokens outside the vocabulary are ignored; a document without any
    vocabulary term gets an empty vector.  An empty vocabulary is an error.
    The vectors are written as plain structs and read back as vectors, so
    they are built by Spark's own functions.
    """
    size = vocab.count()
    if size == 0:
        raise ValueError("empty topic vocabulary: no terms are left after dropping the most frequent ones")
    tokens = docs.select("_row", "clause_no", F.explode_outer("tokens").alias("term"))
    counts = (tokens.join(vocab.select("term", "term_id"), "term", "left")
              .groupBy("_row", "clause_no", "term_id").agg(F.count(F.lit(1)).cast("double").alias("n")))
    entry = F.when(F.col("term_id").isNotNull(), F.struct("term_id", "n"))
    rows = counts.groupBy("_row", "clause_no").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    sparse = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).cast("int").alias("size"),
                      F.col("entries.term_id").alias("indices"), F.col("entries.n").alias("values"))
    spark = docs.sparkSession
    path = fresh_work_dir(spark, "count_vectors")
    rows.select(sparse.alias("features")).write.parquet(path)
    return spark.read.schema(T.StructType([T.StructField("features", VectorUDT())])).parquet(path)


def fit_topics(docs: DataFrame, vocab: DataFrame, k: int = 3, max_iter: int = 10, seed: int = 104729):
    """LDA by expectation-maximisation over the documents' count vectors."""
    return (LDA(k=k, maxIter=max_iter, optimizer="em", seed=seed, featuresCol="features")
            .fit(count_vectors(docs, vocab)))


def describe_topics(model, vocab: DataFrame, n: int = 10) -> DataFrame:
    """``topic, rank, term, weight``: each topic's ``n`` heaviest terms, decoded."""
    topics = model.describeTopics(n)
    flat = topics.select(F.col("topic").cast("int"), F.posexplode(F.arrays_zip("termIndices", "termWeights")))
    flat = flat.select("topic", (F.col("pos") + 1).cast("int").alias("rank"),
                       F.col("col.termIndices").alias("term_id"), F.col("col.termWeights").alias("weight"))
    return (vocab.select("term_id", "term").join(F.broadcast(flat), "term_id")
            .select("topic", "rank", "term", "weight"))


def extreme_group_topics(rows: DataFrame, k: int = 3, max_iter: int = 10, n_terms: int = 10, drop_top: int = 20,
                         seed: int = 104729, keep: tuple[str, ...] = ("side", "airline", "tweet_id"),
                         text: str = "text") -> DataFrame:
    """One topic model per side of a frame tagged with ``side`` (for example
    the rows of the best and the worst group): clause documents, a
    vocabulary without each side's ``drop_top`` most frequent terms, LDA and
    the ``n_terms`` heaviest terms of every topic.

    Returns ``side, <group>, topic, rank, term, weight`` with ``<group>`` the
    second ``keep`` column.  Each side is modelled separately; the side list
    (at most a handful of rows) is the only thing collected.  Sides are fitted from separate threads, so their
    jobs run side by side."""
    group = keep[1]
    docs = cut_lineage(clause_documents(rows, text, keep))
    vocab = cut_lineage(build_vocabulary(docs, "side", drop_top))
    sides = [(r["side"], r[group]) for r in rows.select("side", group).distinct().orderBy("side").collect()]
    if not sides:
        raise ValueError("no rows to model: the frame has no side")
    def model_side(side: str, name: str) -> DataFrame:
        side_vocab = vocab.where(F.col("side") == side)
        model = fit_topics(docs.where(F.col("side") == side), side_vocab, k, max_iter, seed)
        topics = describe_topics(model, side_vocab, n_terms).select(
            F.lit(side).alias("side"), F.lit(name).alias(group), "topic", "rank", "term", "weight")
        return cut_lineage(topics)

    fitted = run_concurrently({side: (lambda s=side, n=name: model_side(s, n)) for side, name in sides})
    out = None
    for side, _ in sides:
        out = fitted[side] if out is None else out.unionByName(fitted[side])
    return out
