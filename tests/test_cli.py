"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

import pytest

from granary.__main__ import file_jobs, jobs, main
from granary.sources.files import write_csv


def test_jobs_are_listed():
    names = set(jobs())
    assert {"word_counts", "flight_graph_report", "publish_post_sentiment", "posts_csv_round_trip"} <= names
    assert "book_lines" not in names and "flight_graph" not in names
    assert {"fewest_flights_from_city", "city_paths_by_length", "similar_posts"} <= names
    assert len(names) == 66
    assert set(file_jobs()) == {"top_words_of_text_folder", "basket_recommendations", "label_new_messages",
                                "route_graph_report_for_city"}


def test_run_writes_result(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="granary-cli-"), "counts")
    assert main(["route_graph_size", sf_dir, "--out", out, "--format", "json"]) == 0
    row = spark.read.json(out).first()
    assert row.vertices > 0 and row.edges >= row.vertices


def test_word_report_on_a_text_folder(spark, tmp_path):
    (tmp_path / "books").mkdir()
    (tmp_path / "books" / "one.txt").write_text("Harbour lights, harbour winds\nlanterns\n")
    out = str(tmp_path / "report")
    assert main(["top_words_of_text_folder", str(tmp_path / "books"), "--out", out]) == 0
    assert [r.value for r in spark.read.text(out).collect()] == ["harbour\t2", "lanterns\t1", "lights\t1"]


def test_city_of_a_graph_job(spark, sf_dir, tmp_path):
    out = str(tmp_path / "edges")
    assert main(["edges_at_city", sf_dir, "--city", "no such city", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 0
    with pytest.raises(SystemExit):
        main(["word_counts", sf_dir, "--city", "no such city"])


def test_route_report_on_a_csv_file(spark, tmp_path):
    # Made-up flights; the columns stand in another order than in the table.
    (tmp_path / "flights.csv").write_text(
        "dest_city_name,note,origin_city_name,origin_airport_id,dest_airport_id\n"
        '"B, TX",x,"A, TX",1,2\n"C, TX",x,"B, TX",2,3\n"A, TX",x,"C, TX",3,1\n"A, TX",x,"C, TX",3,1\n')
    out = str(tmp_path / "report")
    assert main(["route_graph_report_for_city", str(tmp_path / "flights.csv"), "--city", "C, TX", "--out", out]) == 0
    rows = {(r.metric, r.subject): float(r.value) for r in spark.read.csv(out, header=True).collect()}
    assert rows["edges", None] == 3 and rows["out_edges", "C, TX"] == 1
    assert rows["route_matches", "A, TX>B, TX>C, TX"] == 1
    with pytest.raises(SystemExit):
        main(["route_graph_report_for_city", str(tmp_path / "flights.csv")])


def test_jobs_take_tables_as_csv_and_write_reports_where_told(spark, tmp_path):
    write_csv(spark.sql("select * from values (1L, 'Tea'), (2L, 'Milk, fresh') as t(product_id, product_name)")
              .selectExpr("product_id", "product_name", "1 as aisle_id", "1 as department_id"),
              str(tmp_path / "products.csv"))
    write_csv(spark.sql("select o as order_id, p as product_id, 1 as add_to_cart_order, 0 as reordered "
                        "from values (1L, 1L), (1L, 2L), (2L, 1L) as t(o, p)"), str(tmp_path / "order_lines.csv"))
    out = tmp_path / "mined"
    assert main(["basket_rule_mining", str(tmp_path), "--out", str(out)]) == 0
    rules = {(r.rule, float(r.confidence)) for r in spark.read.csv(str(out / "rules"), header=True).collect()}
    assert rules == {("[Tea]=>[Milk, fresh]", 0.5), ("[Milk, fresh]=>[Tea]", 1.0)}
