"""Every job over odd rows: nulls, empty and very long texts, repeats, clashing columns, empty tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from fathom.llm.language_model import fit_language_model, score_texts
from fathom.llm.licence_scan import scan_licences
from fathom.llm.mixing import mix_sources, tempered_weights
from fathom.llm.near_duplicates import near_duplicates
from fathom.llm.neighbours import search_nearest
from fathom.llm.packing import assign_sequences, tokenize
from fathom.llm.pseudonyms import pseudonymise
from fathom.llm.quality import score_quality, with_labels
from fathom.llm.secret_scan import scan_secrets
from fathom.llm.shared import save
from fathom.llm.toxicity import score_toxicity

LAYOUT = "doc_id long, text string, source string, score string, kept string, n_words string, copy string, spans string, offset string"
EXTRA = ("x",) * 6
ROWS = [
    (1, None, "a", *EXTRA),
    (2, "", "a", *EXTRA),
    (3, " \n\t ", None, *EXTRA),
    (4, "word " * 60_000, "a", *EXTRA),
    (5, "y" * 300_000, "b", *EXTRA),
    (6, "the same text twice over here", "b", *EXTRA),
    (6, "the same text twice over here", "b", *EXTRA),
    (None, "a text without an id", "b", *EXTRA),
]


def _pack(docs):
    return assign_sequences(save(tokenize(docs, os.environ["TOKENIZER_DIR"]), "test-pieces"))


def _labels(docs, name):
    return docs.sparkSession.createDataFrame([(1, 1), (2, 0), (4, 1), (4, 0), (None, 1)], f"doc_id long, {name} int")


JOBS = {
    "near_duplicates": near_duplicates,
    "toxicity": lambda d: score_toxicity(d, _labels(d, "toxic")),
    "quality": lambda d: score_quality(d, _labels(d, "quality")),
    "pseudonyms": lambda d: pseudonymise(d, "key"),
    "secrets": scan_secrets,
    "language_model": lambda d: score_texts(d, fit_language_model(d.select("text"))),
}


@pytest.mark.parametrize("name", JOBS)
def test_one_result_per_row(spark, name):
    docs = spark.createDataFrame(ROWS, LAYOUT)
    found = JOBS[name](docs).select("doc_id").collect()
    assert sorted(str(r[0]) for r in found) == sorted(str(r[0]) for r in ROWS)
    assert JOBS[name](docs.where("false")).count() == 0


def test_quality_counts_every_labelled_text(spark):
    docs = spark.range(21_001).selectExpr("id as doc_id", "case when id = 21000 then 'c' when id % 3 = 0 then 'a' else 'b' end as text")
    scores = {r[0]: r[1] for r in score_quality(docs, docs.where("doc_id < 21000").selectExpr("doc_id", "1 as quality")).join(docs, "doc_id").select("text", "score").distinct().collect()}
    for text, n in (("a", 7000), ("b", 14_000)):
        assert scores[text] == pytest.approx(math.log((n + 1) / (21_000 + 8192)) - math.log((n + 1) / (21_001 + 8192)), abs=1e-6)


def test_jobs_with_other_row_counts(spark):
    docs = spark.createDataFrame(ROWS, LAYOUT)
    assert scan_licences(docs).count() == 0
    assert scan_licences(docs.where("false")).count() == 0
    assert _pack(docs).agg(F.countDistinct("doc_id")).first()[0] == 6
    assert _pack(docs.where("false")).count() == 0
    mixed = mix_sources(docs, tempered_weights(docs), size=800)
    assert {r["source"] for r in mixed.select("source").distinct().collect()} == {"a", "b", None}
    assert mix_sources(docs.where("false"), tempered_weights(docs)).count() == 0


def test_vectors_that_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [1.0, 1.0]), (6, [1.0, -1.0]), (6, [1.0, -1.0]), (7, [3.0, 0.0]), (8, [1.0])]
    found = search_nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 5, 1.0), (0, 2, 6, 1.0), (0, 3, 7, 2.0)]
    assert search_nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.col("vec_id") == 0).count() == 0


def test_labels_join_without_moving_the_features(spark, capsys):
    keys = [None if k % 11 == 0 else k % 150 for k in range(300)]
    rows = spark.createDataFrame([(k, (n % 3 << 33) + n // 3, [n]) for n, k in enumerate(keys)], "id long, place long, features array<int>")
    marked = spark.createDataFrame([(k, k % 2) for k in range(0, 150, 3)], "id long, good int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = with_labels(rows, marked)
        found.explain("formatted")
        got = {r["features"][0]: r["good"] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == {n: None if k is None or k % 3 else k % 2 for n, k in enumerate(keys)}
    steps = capsys.readouterr().out.split("\n\n")
    shuffles = [step for step in steps if ") Exchange" in step]
    assert shuffles and not any("features" in step for step in shuffles)
