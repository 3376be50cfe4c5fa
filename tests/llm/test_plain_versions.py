"""The language model, the packed token ids and the secret scan against plain Python versions over whole tables."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fathom.llm.language_model import document_perplexity
from fathom.llm.packing import packed_documents
from fathom.llm.secret_scan import document_secrets

END = None


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


def tokens(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text)
    return [*re.findall(r"[^ \t-\r]+", lowered), END]


def discounts(counts):
    """The three discounts for the counts of counts, and the weight that they take away in total."""
    n1, n2, n3, n4 = (sum(c == k for c in counts) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]


def test_language_model_matches_a_plain_version(spark, sf001, texts):
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    learned = [tokens(t) for i, t in texts.items() if i not in held]
    word = collections.Counter(w for text in learned for w in text)
    pair = collections.Counter(p for text in learned for p in zip([END, *text], text))
    followed = collections.Counter(w for _, w in pair)
    total, left = collections.Counter(), collections.Counter()
    of_pairs, of_words = discounts(pair.values()), discounts(followed.values())
    for (before, _), n in pair.items():
        total[before] += n
        left[before] += of_pairs[min(n, 3)]
    all_left = sum(of_words[min(n, 3)] for n in followed.values()) / len(pair)

    def probability(before, w):
        lower = max(0.0, followed[w] - of_words[min(followed[w], 3)]) / len(pair) + all_left / (len(word) + 1)
        if not total[before]:
            return lower
        n = pair[before, w]
        return (n - of_pairs[min(n, 3)] + left[before] * lower) / total[before]

    n_all, size = sum(word.values()), len(word)
    found = {r["doc_id"]: r for r in document_perplexity(spark, sf001).collect()}
    assert set(found) == set(texts)
    for i, text in texts.items():
        w, got = tokens(text), found[i]
        assert (got["held_out"], got["n_tokens"], got["n_known"], got["train_tokens"]) == (i in held, len(w), sum(word[x] > 0 for x in w), n_all)
        assert got["base_score"] == pytest.approx(sum(math.log10((word[x] + 1) / (n_all + size + 1)) for x in w), rel=1e-9)
        # Contexts are told apart by 32 bits of a hash, so a rare word may share its counts with another.
        assert got["score"] == pytest.approx(sum(math.log10(probability(*p)) for p in zip([END, *w], w)), rel=1e-3)


def test_packed_pieces_hold_the_ids_of_the_library(spark, sf001, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = collections.defaultdict(list)
    for r in packed_documents(spark, sf001).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for k, (piece, start, length, checksum) in enumerate(sorted(pieces[i])):
            assert (piece, start, checksum) == (k, at, zlib.crc32(ids[at : at + length].tobytes()))
            assert length == 1024 or k == 0 or len(ids) <= 1024
            at += length
        assert at == len(ids)


def test_secret_spans_match_plain_patterns(spark, sf001, texts):
    assign = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [("assign", assign, 12), ("access", "(AKIA[A-Z0-9]+)", 18), ("hex", "([0-9a-f]+)", 16)]
    found = {r["doc_id"]: r for r in document_secrets(spark, sf001).collect()}
    assert set(found) == set(texts)
    seen = collections.Counter()
    for i, text in texts.items():
        spans = sorted((m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, p, least) in enumerate(kinds) for m in re.finditer(p, text) if len(m[1]) >= least)
        listed = [s for _, _, s in spans]
        counts = [sum(s.startswith(kind) for s in listed) for kind, _, _ in kinds]
        got = found[i]
        assert [got["n_assign"], got["n_access"], got["n_hex"]] == counts
        assert got["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(got["spans"].split(",")) | {""}
        seen.update(s.split(":")[0] for s in listed)
    assert seen["assign"] and seen["hex"]
