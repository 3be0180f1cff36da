"""The stages one after another on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_drops_what_it_should_and_nothing_else(spark, tmp_path):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in "bdfglm" for b in ("an", "er", "ion", "ous", "ight")]
    prose = lambda n: " ".join(rng.choices(words, k=n)).capitalize() + "."
    texts = {i: prose(rng.randrange(60, 120)) for i in range(60)}
    leak = prose(30)
    texts |= {100 + i: prose(40).upper().replace(" ", "!! $$$ ") for i in range(30)}  # junk
    texts |= {200: texts[0], 201: texts[0], 202: texts[1] + " one more word", 203: f"{prose(40)} {leak} {prose(40)}"}
    rows = [(i, text, "en", None, len(text)) for i, text in texts.items()] + [(204, None, None, "a", None)]
    base = str(tmp_path)
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in texts if i < 200], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{base}/labels.parquet")
    spark.createDataFrame([(0, leak), (1, prose(30))], "item_id bigint, text string").write.parquet(f"{base}/benchmark.parquet")

    docs, columns, kept = spark.read.parquet(f"{base}/documents.parquet"), ["doc_id", "text", "lang", "source", "n_chars"], {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.collect()}
    good = set(range(60)) | {200, 201, 202, 203}
    assert kept["quality classifier"] - {204} == good
    assert kept["exact dedup"] - {204} == good - {0, 200}
    assert kept["n-gram Jaccard join"] - {204} == good - {0, 200, 202}
    assert kept["benchmark decontamination"] - {204} == good - {0, 200, 202, 203}
    final = corpus_pipeline.run(spark, base).where("doc_id != 204")
    assert {r.doc_id: r.text for r in final.collect()} == {i: texts[i] for i in good - {0, 200, 202, 203}}


def test_few_dropped_ids_do_not_shuffle_the_texts(spark, capsys):
    docs = spark.range(10**7).selectExpr("id as doc_id", "cast(id as string) as text")
    few = docs.where("doc_id % 4000000 = 0")  # three ids, which Spark cannot know before it has counted them
    left = corpus_pipeline.without(docs, few)
    left.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert left.where("doc_id < 3").count() == 2
