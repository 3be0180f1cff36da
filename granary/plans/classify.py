"""Sentiment-classifier jobs over ``airline_posts``.

Features are the cleaned, lower-cased, whitespace-split text without English
stop words, as term counts.  Rows split 4:1 by an ``md5`` of the tweet id
(seed 104729) and folds come from the same hash, so every run and every
partitioning gives the same sides, folds and models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.operators import classify as C
from granary.session import cut_lineage, fresh_work_dir
from granary.sources.files import read_csv_columns
from granary.sources.tables import SCHEMAS, read_table


def prepared_posts(spark: SparkSession, base_dir: str) -> C.PreparedPosts:
    return C.prepare_posts(read_table(spark, base_dir, "airline_posts"))


def _model_job(spark: SparkSession, base_dir: str, which: str) -> tuple[C.TunedModel, C.PreparedPosts]:
    prepared = prepared_posts(spark, base_dir)
    tuned = C.train_logistic(prepared) if which == "logistic" else C.train_tree(prepared)
    return tuned, prepared


def logistic_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune, fit and persist a logistic-regression classifier; predict every test post."""
    tuned, prepared = _model_job(spark, base_dir, "logistic")
    C.save_model(tuned, fresh_work_dir(spark, "logistic_model"))
    return C.predict(tuned, prepared.test)


def tree_sentiment_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tune, fit and persist a decision-tree classifier; predict every test post."""
    tuned, prepared = _model_job(spark, base_dir, "tree")
    C.save_model(tuned, fresh_work_dir(spark, "tree_model"))
    return C.predict(tuned, prepared.test)


def logistic_grid_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated weighted F1 of each logistic-regression setting."""
    tuned, _ = _model_job(spark, base_dir, "logistic")
    return C.grid_scores(tuned, spark, {"regParam": "reg_param", "elasticNetParam": "elastic_net"})


def tree_grid_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated weighted F1 of each tree depth."""
    tuned, _ = _model_job(spark, base_dir, "tree")
    return C.grid_scores(tuned, spark, {"maxDepth": "max_depth"})


def sentiment_classifier_job(spark: SparkSession, posts: DataFrame, out_dir: str) -> DataFrame:
    """Train and tune both classifiers, score them on the test set, persist
    the models under ``out_dir/<model>`` and write a text report (row counts,
    then each metric as a percentage with two decimals) under
    ``out_dir/report``.  Returns ``model, metric, value``."""
    counts, metrics, models = C.classification_report(posts)
    for name, tuned in models.items():
        C.save_model(tuned, f"{out_dir}/{name}")
    rows = [tuple(r) for r in metrics.collect()]
    lines = C.report_lines(counts, rows)
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{out_dir}/report")
    return metrics


def sentiment_classifier_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: held-out accuracy, weighted F1, precision and recall of both classifiers."""
    posts = read_table(spark, base_dir, "airline_posts")
    return sentiment_classifier_job(spark, posts, out_dir or fresh_work_dir(spark, "sentiment_classifier"))


def label_new_messages(spark: SparkSession, messages: str, out_dir: str) -> DataFrame:
    """Entry job: learn sentiment from annotated messages and label the others.

    Reads ``message_id, sentiment, text`` from CSV files with a header.  About
    a fifth of the annotated messages, picked by their ids, is held out.  The
    fitted model goes to ``out_dir/model`` and is loaded from there to label
    the held-out and the unannotated messages; ``out_dir/report`` gets the
    held-out accuracy.  Returns ``message_id, label, prediction``."""
    fields = SCHEMAS["service_messages"]
    rows = read_csv_columns(spark, messages, [fields[c] for c in ("message_id", "sentiment", "text")])
    rows = cut_lineage(rows.where("text is not null").distinct())
    annotated = rows.where("sentiment is not null")
    if annotated.isEmpty():
        raise ValueError(f"no annotated messages in {messages}")
    prepared = C.prepare_posts(annotated, "message_id", "text", "sentiment")
    C.save_model(C.train_bayes(prepared), f"{out_dir}/model")

    known = F.col("sentiment").isNotNull()
    others = rows.where(~known | (C.split_side("message_id") == "test"))
    labelled = cut_lineage(C.predict(C.load_model(spark, f"{out_dir}/model"), C.with_terms(
        others.withColumnRenamed("sentiment", "label")), "message_id"))
    accuracy = held_out_accuracy(labelled.where("label is not null"))
    line = "no messages held out" if accuracy is None else f"held-out accuracy: {accuracy * 100:.2f}%"
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.text(f"{out_dir}/report")
    return labelled


def held_out_accuracy(predictions: DataFrame) -> float:
    """Share of rows whose prediction equals the label."""
    return predictions.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
