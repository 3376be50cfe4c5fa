"""Each stage of the corpus pipeline over odd rows. All texts and credentials are made up for these tests."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

LAYOUT = "doc_id long, text string, lang string, source string, n_chars long, score string, row_key string, c0 string"
PLAIN = " ".join(f"word{k}" for k in range(60))
OTHER = " ".join(f"other{k}" for k in range(60))
TOXIC = "you are a stupid worthless idiot and a pathetic moron, you filthy scum"
SECRET = "password = 'hunter2hunter2X'"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        (3, PLAIN), (6, PLAIN + " more"), (6, OTHER), (None, TOXIC), (7, TOXIC), (None, f"see {SECRET}"), (8, f"also {SECRET} here"),
        (9, None), (10, ""), (11, "long " * 60_000), (12, "a short one"), (12, "a short one"),
    ]
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", "y", "z") for i, t in texts], LAYOUT)


def run(spark, docs, data_root, name):
    rows = STAGES[name](spark, docs, f"{data_root}/sf0.1")
    assert STAGES[name](spark, docs.where("false"), f"{data_root}/sf0.1").count() == 0
    assert name == "packing" or rows.columns == docs.columns
    return rows.collect()


def test_toxic_rows_go_whatever_their_id(spark, data_root):
    folder = f"{data_root}/sf0.1"
    real = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    toxic = real.join(spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1").select("doc_id"), "doc_id", "left_semi").limit(20)
    unnamed = toxic.withColumn("doc_id", F.lit(None).cast("long")).withColumn("lang", F.lit("unnamed"))
    kept = STAGES["toxicity"](spark, real.unionByName(unnamed), folder)
    assert kept.where("lang = 'unnamed'").count() <= 4 and kept.count() > 0.8 * real.count()


def test_unrelated_rows_of_one_id_stay(spark, docs, data_root):
    kept = collections.Counter((r.doc_id, r.text) for r in run(spark, docs, data_root, "near_duplicates"))
    every = collections.Counter((r.doc_id, r.text) for r in docs.collect())
    assert every - kept == collections.Counter([(6, PLAIN + " more")])


def test_live_secrets_go_whatever_their_id(spark, docs, data_root):
    rows = run(spark, docs, data_root, "secrets")
    assert len(rows) == docs.count() and not [r for r in rows if "hunter2" in (r.text or "")]
    assert {r.text for r in rows if "[secret]" in (r.text or "")} == {"see password = '[secret]'", "also password = '[secret]' here"}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and (r.score, r.c0) == ("x", "z") for r in rows)


def test_mixed_rows_are_rows_of_the_input(spark, docs, data_root):
    assert {(r.doc_id, r.text) for r in run(spark, docs, data_root, "mixing")} <= {(r.doc_id, r.text) for r in docs.collect()}


def test_copies_are_told_apart_after_packing(spark, docs, data_root):
    rows = run(spark, docs, data_root, "packing")
    assert len({(r.row_number, r.piece) for r in rows}) == len(rows) and len({r.row_number for r in rows}) == docs.count()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    used = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert used[r.sequence_id] == r.offset and len(r.tokens) == 4 * r.length
        used[r.sequence_id] += r.length
