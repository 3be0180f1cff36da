"""The physical plans keep the properties the operators rely on at scale."""

from __future__ import annotations

from granary.plans import baskets, graph, posts, ratings, streams, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, sf_dir):
    from granary.operators import ratings as R
    from granary.operators import words as W

    assert "TakeOrderedAndProject" in plan_of(R.top_rated(ratings.parse_rating_lines(spark, sf_dir)))
    assert "TakeOrderedAndProject" in plan_of(W.top_words(words.book_lines(spark, sf_dir), "line"))


def test_per_group_top_k_limits_before_the_exchange(spark, sf_dir):
    import re

    plan = plan_of(words.top_words_per_book(spark, sf_dir))
    window_exchange = re.search(r"Exchange hashpartitioning\(book_id#\d+L?, \d+\)", plan)
    assert window_exchange is not None
    # The plan prints top-down: the final limit sits above the exchange, the partial one below it.
    assert plan.find("Final") < window_exchange.start() < plan.find("Partial")


def test_catalog_join_is_broadcast(spark, sf_dir):
    plan = plan_of(baskets.order_lines_named(spark, sf_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_columns_are_pruned_and_filters_pushed(spark, sf_dir):
    plan = plan_of(graph.route_vertices(spark, sf_dir))
    assert "ReadSchema: struct<origin_city_name:string>" in plan
    plan = plan_of(posts.gold_confusion_matrix(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(airline_sentiment_gold)]" in plan


def test_lexicon_scores_shuffle_once(spark, sf_dir):
    plan = plan_of(streams.lexicon_scores(spark, sf_dir))
    big_side = plan.split("BroadcastExchange")[0]
    assert big_side.count("Exchange hashpartitioning(post_id") == 1
