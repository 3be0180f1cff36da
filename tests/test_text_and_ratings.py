"""Tokenizers, word counts and rating parsing on small hand-built rows."""

from __future__ import annotations

from granary.functions import text as T
from granary.operators import ratings as R
from granary.operators import words as W
from granary.operators.posts import whitespace_tokens
from granary.operators.topics import clause_documents

# Invented prose lines for the word counter.
LINES = ["However, Sherlock's reasoning--SHOULD persist.", "sherlock couldn't reason; 1234567 e-mail@example"]


def test_top_words_fixture(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    got = [tuple(r) for r in W.top_words(df, "line", 20).collect()]
    assert got == [("sherlock", 2), ("1234567", 1), ("couldn", 1), ("mail@example", 1), ("persist", 1),
                   ("reason", 1), ("reasoning", 1)]


def test_tokenizer_edge_cases(spark):
    rows = [("",), ("\t\r\n",), ("Ça-va CAFÉS\fxxxxxx!across",), ("tiny words only",)]
    df = spark.createDataFrame(rows, "line string").select(T.tokenize_words("line").alias("t"))
    assert [r.t for r in df.collect()] == [[], [], ["xxxxxx"], []]
    df2 = spark.createDataFrame([("Ça-va CAFÉSX",)], "line string").select(T.tokenize_words("line").alias("t"))
    assert df2.first().t == ["caféсx".replace("с", "s")]


def test_java_split_rules(spark):
    rows = [(" a  b ",), ("",), ("   ",), ("x",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.t for r in df.select(T.tokenize_whitespace("s").alias("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x"]]
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,",), (" ",)], "s string")
    clauses = [r.c for r in df.select(T.split_clauses("s").alias("c")).collect()]
    assert clauses == [["a", "", "b"], [""], [], [" "]]


def test_tokens_of_posts_without_words(spark):
    # Made-up posts: empty, only punctuation, only spaces, only commas, spaces and commas.
    rows = [(1, ""), (2, "?!."), (3, "   "), (4, ",,"), (5, " , "), (6, None)]
    df = spark.createDataFrame(rows, "tweet_id long, text string")
    tokens = {r.tweet_id: r.tokens for r in whitespace_tokens(df.where("text is not null")).collect()}
    assert tokens == {1: [""], 2: [""], 3: [], 4: [""], 5: []}
    clauses = clause_documents(df, keep=("tweet_id",)).orderBy("tweet_id", "clause_no").collect()
    assert [(r.tweet_id, r.clause_no, r.tokens) for r in clauses] == [
        (1, 0, []), (2, 0, []), (3, 0, []), (5, 0, []), (5, 1, [])]


def test_punctuation_and_alpha_tokens(spark):
    df = spark.createDataFrame([("@A Great crew, smooth flight!",), ("don't mind",)], "t string")
    assert [r.c for r in df.select(T.strip_punctuation("t").alias("c")).collect()] == \
        ["A Great crew smooth flight", "dont mind"]
    clauses = df.select(T.F.posexplode(T.split_clauses("t")).alias("n", "c"))
    toks = [r.k for r in clauses.select(T.tokenize_alpha("c").alias("k")).collect()]
    assert toks == [["great", "crew"], ["smooth"], ["mind"]]


def test_rating_fixture(spark):
    lines = ["userId,movieId,rating,timestamp", "1,10,5.0,0", "2,10,4.0,0", "3,10,3.0,0", "1,20,5.0,0",
             "2,30,4.0,0", "3,30,bad,0", "4", " 5 , 30 , 4.0 \r", "6,,3.0", "7,40,4.5x", "8,40,NaN", "9,40,3..5"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    parsed = R.parse_ratings(df)
    top = [tuple(r) for r in R.top_rated(parsed).collect()]
    assert top == [("20", 5.0, 1), ("10", 4.0, 3), ("30", 4.0, 2)]
    reasons = {r.line_id: r.reason for r in R.quarantine_ratings(df).collect()}
    assert reasons == {6: "bad_rating", 7: "short", 9: "no_movie", 10: "bad_rating", 11: "bad_rating",
                       12: "bad_rating"}
    ts = {r.line_id: r.ts for r in parsed.collect()}
    assert ts[1] == 0 and ts[8] is None


def test_top_words_plan_is_bounded(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    plan = W.top_words(df, "line")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_approx_top_words_matches_exact(spark, sf_dir):
    from granary.plans import words as P

    exact = {r.word: r.n for r in W.top_words(P.book_lines(spark, sf_dir), "line", 20).collect()}
    approx = {r.word: r.n_estimate for r in P.approx_top_words(spark, sf_dir).collect()}
    assert set(approx) == set(exact)
    for w, n in exact.items():
        assert abs(approx[w] - n) <= 0.01 * n


def test_approx_top_words_with_far_more_words_than_it_tracks(spark):
    frequent = spark.range(20_000).selectExpr("concat('common', char(97 + id % 20)) as line")
    rare = spark.range(30_000).selectExpr("translate(concat('rareword', id), '0123456789', 'abcdefghij') as line")
    got = {r.word: r.n_estimate for r in W.approx_top_words(frequent.union(rare), "line", tracked=4000).collect()}
    assert set(got) == {f"common{chr(97 + i)}" for i in range(20)}
    assert all(abs(n - 1000) <= 50 for n in got.values())


def test_approx_distinct_within_tolerance(spark, sf_dir):
    from granary.plans import words as P

    exact = W.word_counts(P.book_lines(spark, sf_dir), "line").count()
    est = P.approx_distinct_words(spark, sf_dir).first().distinct_words
    assert abs(est - exact) <= 0.02 * exact
    raters = {r.movie_id: r.raters for r in
              __import__("granary.plans.ratings", fromlist=["x"]).approx_distinct_raters_per_movie(spark, sf_dir)
              .collect()}
    parsed = R.parse_ratings(__import__("granary.plans.ratings", fromlist=["x"]).rating_lines(spark, sf_dir))
    exact_r = {r.movie_id: r.c for r in parsed.groupBy("movie_id").agg(
        T.F.countDistinct("user_id").alias("c")).collect()}
    assert set(raters) == set(exact_r)
    assert all(abs(raters[m] - c) <= 0.05 * c for m, c in exact_r.items())


def test_column_functions_stay_in_the_jvm(spark):
    from granary.functions import scores as SC

    df = spark.createDataFrame([("a, b. C!", [1, 2], ["x"])], "t string, c array<int>, i array<string>")
    out = df.select(T.tokenize_words("t"), T.tokenize_whitespace("t"), T.split_clauses("t"), T.tokenize_alpha("t"),
                    T.split_on_space("t"), T.lexicon_tokens("t"), T.split_sentences("t"), T.strip_punctuation("t"),
                    T.normalize_words(T.split_on_space("t")), SC.score_labels(T.F.lit("neutral")),
                    SC.list_message("c"), SC.format_itemset("i"), SC.format_rule("i", "i"),
                    SC.sentiment_bucket(T.F.lit(3)))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
