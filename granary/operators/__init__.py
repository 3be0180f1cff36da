"""DataFrame -> DataFrame operators: words, ratings, posts, classifiers, TF-IDF, topics,
baskets, graphs, lexicons, sentence sentiment and exact distributed ranking."""
