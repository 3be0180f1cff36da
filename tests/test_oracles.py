"""Every query with a SQL statement of its result is compared with DuckDB
over the same tables, at sf0.01 and on the odd tables (nulls, repeats)."""

from __future__ import annotations

import pytest

from granary.plans import baskets, graph, ingest, posts, ratings, streams, topics, words
from tests.conftest import duck, rows_of, sql_rows

CASES = {
    "word_counts": (words.word_counts, words.WORD_COUNTS_SQL),
    "top_words_report": (words.top_words_report, words.TOP_WORDS_SQL),
    "approx_top_words": (words.approx_top_words, words.APPROX_TOP_WORDS_SQL),
    "approx_distinct_raters_per_movie": (ratings.approx_distinct_raters_per_movie, ratings.DISTINCT_RATERS_SQL),
    "book_line_tokens": (words.book_line_tokens, words.BOOK_LINE_TOKENS_SQL),
    "top_words_per_book": (words.top_words_per_book, words.TOP_WORDS_PER_BOOK_SQL),
    "parse_rating_lines": (ratings.parse_rating_lines, ratings.PARSE_RATING_LINES_SQL),
    "rating_line_quarantine": (ratings.rating_line_quarantine, ratings.RATING_LINE_QUARANTINE_SQL),
    "movie_mean_ratings": (ratings.movie_mean_ratings, ratings.MOVIE_MEAN_RATINGS_SQL),
    "top_rated_movies_report": (ratings.top_rated_movies_report, ratings.TOP_RATED_MOVIES_SQL),
    "labeled_posts": (posts.labeled_posts, posts.LABELED_POSTS_SQL),
    "post_sentiment_scores": (posts.post_sentiment_scores, posts.POST_SENTIMENT_SCORES_SQL),
    "airline_mean_scores": (posts.airline_mean_scores, posts.AIRLINE_MEAN_SCORES_SQL),
    "best_worst_airlines": (posts.best_worst_airlines, posts.BEST_WORST_AIRLINES_SQL),
    "extreme_airline_posts": (posts.extreme_airline_posts, posts.EXTREME_AIRLINE_POSTS_SQL),
    "clean_post_text": (posts.clean_post_text, posts.CLEAN_POST_TEXT_SQL),
    "post_whitespace_tokens": (posts.post_whitespace_tokens, posts.POST_WHITESPACE_TOKENS_SQL),
    "sentiment_label_index": (posts.sentiment_label_index, posts.SENTIMENT_LABEL_INDEX_SQL),
    "gold_confusion_matrix": (posts.gold_confusion_matrix, posts.GOLD_CONFUSION_MATRIX_SQL),
    "gold_label_metrics": (posts.gold_label_metrics, posts.GOLD_LABEL_METRICS_SQL),
    "train_test_split": (posts.train_test_split, posts.TRAIN_TEST_SPLIT_SQL),
    "dataset_counts": (posts.dataset_counts, posts.DATASET_COUNTS_SQL),
    "post_tf_idf": (posts.post_tf_idf, posts.POST_TF_IDF_SQL),
    "similar_posts": (posts.similar_posts, posts.SIMILAR_POSTS_SQL),
    "order_lines_named": (baskets.order_lines_named, baskets.ORDER_LINES_NAMED_SQL),
    "order_baskets": (baskets.order_baskets, baskets.ORDER_BASKETS_SQL),
    "frequent_itemsets": (baskets.frequent_itemsets, baskets.FREQUENT_ITEMSETS_SQL),
    "association_rules": (baskets.association_rules, baskets.ASSOCIATION_RULES_SQL),
    "basket_rule_mining": (baskets.basket_rule_mining, baskets.BASKET_RULE_MINING_SQL),
    "route_vertices": (graph.route_vertices, graph.ROUTE_VERTICES_SQL),
    "route_edges": (graph.route_edges, graph.ROUTE_EDGES_SQL),
    "route_graph_size": (graph.route_graph_size, graph.ROUTE_GRAPH_SIZE_SQL),
    "edges_at_city": (graph.edges_at_city, graph.EDGES_AT_CITY_SQL),
    "city_degrees": (graph.city_degrees, graph.CITY_DEGREES_SQL),
    "top_degree_cities": (graph.top_degree_cities, graph.TOP_DEGREE_CITIES_SQL),
    "two_hop_paths": (graph.two_hop_paths, graph.TWO_HOP_PATHS_SQL),
    "route_matches": (graph.route_matches, graph.ROUTE_MATCHES_SQL),
    "city_pagerank": (graph.city_pagerank, graph.CITY_PAGERANK_SQL),
    "city_pagerank_all_cities": (graph.city_pagerank_all_cities, graph.CITY_PAGERANK_ALL_CITIES_SQL),
    "top_pagerank_cities": (graph.top_pagerank_cities, graph.TOP_PAGERANK_CITIES_SQL),
    "flight_graph_report": (graph.flight_graph_report, graph.FLIGHT_GRAPH_REPORT_SQL),
    "post_clause_tokens": (topics.post_clause_tokens, topics.POST_CLAUSE_TOKENS_SQL),
    "topic_vocabulary": (topics.topic_vocabulary, topics.TOPIC_VOCABULARY_SQL),
    "clause_count_vectors": (topics.clause_count_vectors, topics.CLAUSE_COUNT_VECTORS_SQL),
    "lexicon_words": (streams.lexicon_words, streams.LEXICON_WORDS_SQL),
    "lexicon_scores": (streams.lexicon_scores, streams.LEXICON_SCORES_SQL),
    "normalized_post_words": (streams.normalized_post_words, streams.NORMALIZED_POST_WORDS_SQL),
    "post_stream_filter": (streams.post_stream_filter, streams.POST_STREAM_FILTER_SQL),
    "sentence_sentiment": (streams.sentence_sentiment, streams.SENTENCE_SENTIMENT_SQL),
    "sentiment_messages": (streams.sentiment_messages, streams.SENTIMENT_MESSAGES_SQL),
    "publish_post_sentiment": (streams.publish_post_sentiment, streams.PUBLISH_POST_SENTIMENT_SQL),
    "posts_csv_round_trip": (ingest.posts_csv_round_trip, ingest.POSTS_CSV_ROUND_TRIP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_query_matches_sql(spark, sf_dir, odd_dir, name, which):
    base = sf_dir if which == "sf" else odd_dir
    fn, sql = CASES[name]
    got = rows_of(fn(spark, base))
    want = sql_rows(duck(base), sql)
    assert len(got) == len(want)
    assert got == want
