"""Label scores, extreme groups, metrics, classifier laws, baskets and topics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from granary.operators import baskets as B
from granary.operators import posts as P

# Invented labelled posts.
POSTS = [(1, "A", "positive", "@A Great crew, smooth flight!"), (2, "A", "neutral", "don't mind"),
         (3, "B", "negative", "late again, lost bags"), (4, "B", "neutral", "gate changed"),
         (5, "B", "positive", None), (6, "C", "weird", "x")]


def test_extreme_groups_fixture(spark):
    df = spark.createDataFrame(POSTS, "tweet_id long, airline string, airline_sentiment string, text string")
    scored = P.with_label_score(P.select_labeled_text(df))
    assert scored.count() == 5
    sides = {r.side: (r.airline, r.mean_score) for r in P.extreme_groups(P.group_mean_score(scored)).collect()}
    assert sides == {"best": ("A", 3.75), "worst": ("B", 1.75)}
    rows = P.rows_of_extreme_groups(scored, P.extreme_groups(P.group_mean_score(scored)))
    assert sorted((r.side, r.tweet_id) for r in rows.collect()) == [("best", 1), ("best", 2), ("worst", 3),
                                                                    ("worst", 4)]


def test_single_group_is_both_sides(spark):
    df = spark.createDataFrame([(1, "A", "positive", "x")], "tweet_id long, airline string, "
                               "airline_sentiment string, text string")
    sides = P.extreme_groups(P.group_mean_score(P.with_label_score(df))).collect()
    assert sorted((r.side, r.airline) for r in sides) == [("best", "A"), ("worst", "A")]


def test_basket_fixture(spark):
    lines = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (3, 3), (4, 2), (4, 2), (5, 99)]
    products = [(1, "milk"), (2, "bread"), (3, "eggs")]
    ol = spark.createDataFrame(lines, "order_id long, product_id long")
    pr = spark.createDataFrame(products, "product_id long, product_name string")
    bk = B.build_baskets(B.attach_item_names(ol, pr))
    assert bk.count() == 4
    itemsets, rules = B.mine_baskets(bk, 0.5, 0.22)
    got = {tuple(r["items"]): r["freq"] for r in itemsets.collect()}
    assert got == {("bread",): 3, ("milk",): 3, ("eggs",): 2, ("bread", "milk"): 2, ("eggs", "milk"): 2}
    conf = {(tuple(r.antecedent), tuple(r.consequent)): round(r.confidence, 6) for r in rules.collect()}
    assert conf == {(("eggs",), ("milk",)): 1.0, (("bread",), ("milk",)): 0.666667,
                    (("milk",), ("bread",)): 0.666667, (("milk",), ("eggs",)): 0.666667}
    rendered = {r.rendered for r in B.render_mining(itemsets, rules).collect()}
    assert "[bread,milk]" in rendered and "[eggs]=>[milk]" in rendered


def test_rules_match_spark_fpgrowth(spark, sf_dir):
    from pyspark.ml.fpm import FPGrowth

    from granary.plans import baskets as PB

    bk = PB.baskets(spark, sf_dir)
    mine = {(tuple(r.antecedent), tuple(r.consequent)): round(r.confidence, 9)
            for r in B.association_rules(bk, 0.01, 0.22).collect()}
    model = FPGrowth(itemsCol="items", minSupport=0.01, minConfidence=0.22).fit(bk)
    theirs = {(tuple(sorted(r.antecedent)), tuple(r.consequent)): round(r.confidence, 9)
              for r in model.associationRules.collect()}
    assert mine == theirs


def test_topics_invariants(spark, sf_dir):
    from granary.plans import topics as PT

    topics = PT.airline_extreme_topics(spark, sf_dir).collect()
    vocab = {(r.side, r.term) for r in PT.topic_vocabulary(spark, sf_dir).collect()}
    assert {r.side for r in topics} == {"best", "worst"}
    by_topic = {}
    for r in topics:
        assert 0.0 <= r.weight <= 1.0
        assert (r.side, r.term) in vocab
        by_topic.setdefault((r.side, r.topic), []).append((r.rank, r.weight))
    assert len(by_topic) == 6
    for ranks in by_topic.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, 11))
        assert all(a[1] >= b[1] for a, b in zip(ranks, ranks[1:]))


def test_empty_vocabulary_fails_clearly(spark):
    from granary.operators import topics as TP

    df = spark.createDataFrame([("best", "A", 1, "tiny words, only here")],
                               "side string, airline string, tweet_id long, text string")
    docs = TP.clause_documents(df, keep=("side", "airline", "tweet_id"))
    with pytest.raises(ValueError, match="empty topic vocabulary"):
        TP.count_vectors(docs, TP.build_vocabulary(docs))


def test_count_vectors_ignore_unknown_terms(spark):
    from granary.operators import topics as TP

    docs = spark.createDataFrame([(1, 0, ["beta", "alpha", "zzz", "alpha"]), (1, 1, []), (2, 0, ["zzz"])],
                                 "_row long, clause_no int, tokens array<string>")
    vocab = spark.createDataFrame([("alpha", 0), ("beta", 1)], "term string, term_id int")
    vectors = sorted(r.features.toArray().tolist() for r in TP.count_vectors(docs, vocab).collect())
    assert vectors == [[0.0, 0.0], [0.0, 0.0], [2.0, 1.0]]
