"""Lexical search, spelling variants and word-level token ids against plain versions of each.

Misspelt and mixed texts below are made up for these tests.
"""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fathom.llm.lexical_search import benchmark_rankings, rank_documents
from fathom.llm.spelling_variants import group_spellings, words_of
from fathom.llm.word_bpe import VOCABULARY, TextEncoder, decode_texts, document_encodings, encode_texts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, top=20):
    """Scores of all documents for all items, one at a time."""
    bags = [(i, collections.Counter(terms(t))) for i, t in docs]
    held = collections.Counter(t for _, bag in bags for t in bag)
    n_docs, n_terms = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    out = []
    for item, text in items:
        weights = [(t, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))) for t in terms(text)]
        scores = []
        for doc, bag in bags:
            m = 100 - 25 + (25 * bag.total() * n_docs) // max(1, n_terms)
            scores.append((-sum(w * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t, w in weights if bag[t]), doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1) if score < 0]
    return sorted(out)


def test_rankings_match_a_plain_version(spark, sf001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, benchmark_rankings(spark, sf001).collect())) == plain_ranking(docs, items)


def test_rankings_of_odd_rows_in_small_blocks(spark):
    texts = [None, "", " .,;\x7f", "the cat the", "The-cat; naïve CAT_dog", "dog " * 30_000, "x" * 3_000_000 + " cat", "cat", "cat", "ñandú 42 cat dog"]
    docs = list(enumerate(texts, 1))
    items = [(1, "the cat"), (2, "naïve dog dog"), (3, None), (4, "..."), (5, "absent"), (6, "ñandú 42 " * 3)]
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, rank string, score int")
    wanted = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    for cells in (1, 1000):
        assert sorted(map(tuple, rank_documents(table, wanted, top=3, block_cells=cells).collect())) == plain_ranking(docs, items, 3)
    assert rank_documents(table.where("false"), wanted).count() == 0
    assert rank_documents(table, wanted.where("false")).count() == 0
    no_id = spark.createDataFrame([(None, "cat"), (7, "cat")], "doc_id long, text string")
    assert [r["doc_id"] for r in rank_documents(no_id, wanted.where("item_id = 1")).orderBy("rank").collect()] == [7, None]


def edits(word, letters):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    yield from (a + b[1:] for a, b in cuts if b)
    yield from (a + c + b for a, b in cuts for c in letters)
    yield from (a + c + b[1:] for a, b in cuts if b for c in letters if c != b[0])


def plain_spellings(counts):
    letters = sorted(set("".join(counts)))
    form, out = {}, {}
    for word, n in counts.items():
        near = {w for w in edits(word, letters) if w in counts}
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 5 * n else None
        out[word] = len(near)
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, counts[word], out[word], counts.get(form[word])


def test_spellings_match_a_plain_version(spark, sf001):
    texts = [r[0] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    found = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in found.items() if len(w) >= 6 and n >= 5}
    rows = group_spellings(words_of(spark.read.parquet(f"{sf001}/documents.parquet").select("text"))).collect()
    assert set(map(tuple, rows)) == set(plain_spellings(counts)) and len(rows) == len(counts)


def test_spellings_of_generated_words(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(60):
        word, n = "".join(rng.choice("aenrtbzéß") for _ in range(rng.randint(6, 12))), 3000
        while n >= 5:
            counts[word] = n
            word, n = rng.choice([w for w in edits(word, "aenbzé") if len(w) >= 6]), n // rng.choice([2, 5, 7])
    counts |= {"y" * 40_000: 6, "y" * 39_999 + "z": 31, "y" * 39_999: 30}
    words = spark.createDataFrame(list(counts.items()), "word string, n int").withColumn("k", F.explode(F.sequence(F.lit(1), "n")))
    few = spark.createDataFrame([(None,), ("",), ("short",), ("seldom",)], "word string")
    rows = group_spellings(words.select("word").unionByName(few)).collect()
    expected = {r[:3] + r[3:] for r in plain_spellings({w: n for w, n in counts.items() if len(w) < 100})}
    assert {tuple(r) for r in rows if len(r["word"]) < 100} == expected
    assert sorted(tuple(r)[3:] for r in rows if len(r["word"]) > 100) == [(6, 2, 31), (30, 2, None), (31, 2, None)]
    assert group_spellings(few).count() == 0


def test_token_ids_equal_those_of_the_library(spark, sf001, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    docs = encode_texts(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text"), vocabulary)
    decoded = {r["doc_id"]: r["decoded"] for r in decode_texts(docs, vocabulary).collect()}
    tokens = {r["doc_id"]: np.frombuffer(r["tokens"], dtype="<u4").tolist() for r in docs.collect()}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert tokens[r["doc_id"]] == ids and decoded[r["doc_id"]] == library.decode(ids, skip_special_tokens=False)
    assert document_encodings(spark, sf001).agg(F.sum("n_tokens")).first()[0] == sum(map(len, tokens.values()))


def test_token_ids_of_odd_texts(vocabulary):
    library, encoder, rng = Tokenizer.from_file(vocabulary), TextEncoder(vocabulary), random.Random(1)
    pieces = [t.replace("</w>", "") for t in library.get_vocab()]
    letters = "abcdeilnorst'<|>éßİΣς　́ =\x1c\x85﻿12½²字कि😀ÅA\x0b̸"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 5))) for _ in range(5000)]
    texts += ["", "a<|endoftext|>b <|startoftext|><|endoftext|", "a" * 100_000, "the" * 3000 + " '" * 99, "ab " * 100_000]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(t, dtype="<u4").tolist() for t in encoder.encode(texts)] == expected


def test_token_ids_of_odd_rows(spark, vocabulary):
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "Hello", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary)
    assert [tuple(r) for r in decode_texts(encoded, vocabulary).orderBy(F.desc("doc_id")).collect()] == [(2, ""), (2, ""), (1, ""), (None, "hello</w>")]
    assert encode_texts(docs.where("false"), vocabulary).count() == 0
