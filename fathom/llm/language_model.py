"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs as blocks of hashes: each task adds up what it
has read, cuts the sorted counts at fixed hash ranges (shards), and one task per
shard merges its blocks. A shard becomes a sorted array in shared storage, which
scoring workers map into memory and search, so no worker loads the model.

A pair's key holds 32 bits of each word's hash, scrambled one to one, so that
the words' own counts can be recovered from the pairs. Word counts use 64 bits.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.shared import hash_words, mix, mounted_folder, read_table, save, unmix
from fathom.session import ship_package

#: Stands for the end of a text and for what precedes its first word.
END = mix(np.array([1], dtype=np.uint64))[0]
#: Keys a counting task holds before it passes them on.
BUFFER_KEYS = 4_000_000
_LOW = np.uint64(0xFFFFFFFF)
_BLOCK = "kind string, shard int, keys binary, counts binary"


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text closed by an end, and where each text begins."""
    words, first = hash_words(column)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def pair_keys(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A key for each token together with the one before it (the end, for a text's first)."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[first[:-1]] = END
    return mix((before & ~_LOW) | (words >> np.uint64(32)))


def _shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def _blocks(kind: str, keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """Sorted counts as one row per shard."""
    cuts = np.searchsorted(_shard_of(keys, shards), np.arange(shards + 1))
    parts = [(s, keys[a:b].tobytes(), counts[a:b].tobytes()) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    columns = list(zip(*parts, strict=True)) or [(), (), ()]
    arrays = [pa.array([kind] * len(parts), pa.string()), pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])]
    return pa.RecordBatch.from_arrays(arrays, names=["kind", "shard", "keys", "counts"])


def _counter(shards: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {"word": [], "pair": []}

        def flush() -> Iterator[pa.RecordBatch]:
            for kind, parts in held.items():
                if parts:
                    yield _blocks(kind, *add_up(*map(np.concatenate, zip(*parts, strict=True))), shards)
                    parts.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                words, first = tokens(batch.column(0).slice(at, 2000))
                for kind, keys in (("word", words), ("pair", pair_keys(words, first))):
                    held[kind].append(np.unique(keys, return_counts=True))
                if sum(len(p[0]) for parts in held.values() for p in parts) > BUFFER_KEYS:
                    yield from flush()
        yield from flush()

    return count


def _merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return add_up(*(np.frombuffer(b"".join(rows[c]), dtype=t) for c, t in (("keys", np.uint64), ("counts", np.int64))))


def _store(folder: str, name: str, *arrays: np.ndarray) -> None:
    """Write arrays under a temporary name and rename them, so that a repeated task leaves whole files."""
    for k, array in enumerate(arrays):
        part = f"{folder}/{name}.{k}.{uuid.uuid4().hex}"
        with open(part, "wb") as file:
            np.save(file, array)
        os.replace(part, f"{folder}/{name}.{k}.npy")


def _merge_counts(folder: str, shards: int) -> Callable:
    """Merge the blocks of a shard, store them, and pass on what the next step needs.

    Words give their number and total. Pairs give how often each number of
    occurrences (one to four) is found, and per word code its count and its
    continuations: one row as context and one as follower.
    """

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        kind, shard = rows["kind"].iloc[0], int(rows["shard"].iloc[0])
        keys, counts = _merged(rows)
        _store(folder, f"{kind}-{shard}", keys, counts.astype(np.uint32 if counts.max() < 1 << 32 else np.uint64))
        totals = np.array([len(keys), counts.sum(), *((counts == n).sum() for n in (1, 2, 3, 4))], dtype=np.int64)
        out = [(f"{kind}-totals", shard, b"", totals.tobytes())]
        if kind == "pair":
            plain = unmix(keys)
            context, follower = plain >> np.uint64(32), plain & _LOW
            facts = {"total": (context, counts), "followed": (follower, np.ones_like(counts))}
            facts |= {f"context{n}": (context[hit], counts[hit] * 0 + 1) for n, hit in ((1, counts == 1), (2, counts == 2), (3, counts > 2))}
            for fact, (codes, n) in facts.items():
                block = _blocks(fact, *add_up(codes << np.uint64(32), n), shards).to_pandas()
                out += list(block.itertuples(index=False, name=None))
        return pd.DataFrame(out, columns=["kind", "shard", "keys", "counts"])

    return merge


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """The three modified Kneser-Ney discounts for counts of one, two, and three or more."""
    if not min(n1, n2, n3):
        return np.array([0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    found = np.array([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(found, 0.05, [0.95, 1.9, 2.9])


def _merge_words(folder: str, discount: np.ndarray) -> Callable:
    """Per word code: its total as a context, the weight it leaves to the lower order, and how many words it follows."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        facts = {kind: _merged(part) for kind, part in rows.groupby("kind")}
        codes = np.unique(np.concatenate([keys for keys, _ in facts.values()]))

        def of(kind: str) -> np.ndarray:
            out = np.zeros(len(codes))
            if kind in facts:
                out[np.searchsorted(codes, facts[kind][0])] = facts[kind][1]
            return out

        total = of("total")
        left = sum(discount[n - 1] * of(f"context{n}") for n in (1, 2, 3)) / np.maximum(1, total)
        followed = of("followed")
        _store(folder, f"code-{rows['shard'].iloc[0]}", codes, np.stack([total, left, followed], axis=1))
        n = np.array([len(codes), followed.sum(), *((followed == k).sum() for k in (1, 2, 3, 4)), (followed > 2).sum()], dtype=np.int64)
        return pd.DataFrame([(n.tobytes(),)], columns=["counts"])

    return merge


class Shards:
    """Sorted hash arrays on shared storage, mapped into memory when first searched."""

    def __init__(self, folder: str, kind: str, shards: int) -> None:
        self.folder, self.kind, self.shards, self.open = folder, kind, shards, {}

    def find(self, keys: np.ndarray, width: int = 1) -> np.ndarray:
        """The values stored for each key, zero where there is none."""
        distinct, place = np.unique(keys, return_inverse=True)
        out = np.zeros((len(distinct), width))
        cuts = np.searchsorted(_shard_of(distinct, self.shards), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            if shard not in self.open:
                files = [f"{self.folder}/{self.kind}-{shard}.{k}.npy" for k in (0, 1)]
                self.open[shard] = [np.load(f, mmap_mode="r") for f in files] if os.path.exists(files[0]) else None
            if self.open[shard]:
                stored, values = self.open[shard]
                part = distinct[cuts[shard] : cuts[shard + 1]]
                at = np.minimum(np.searchsorted(stored, part), len(stored) - 1)
                hit = stored[at] == part
                out[cuts[shard] : cuts[shard + 1]][hit] = values[at[hit]].reshape(-1, width)
        return out[place]


def _sums(rows: list, width: int) -> np.ndarray:
    return sum((np.frombuffer(r["counts"], dtype=np.int64) for r in rows), np.zeros(width, dtype=np.int64))


def fit_language_model(texts: DataFrame, shards: int | None = None) -> dict:
    """Count the ``text`` column of a table and store the model; returns what scoring needs.

    Null texts count as empty. The number of shards defaults to the session's
    number of shuffle partitions. Only sums over shards reach the driver.
    """
    spark = texts.sparkSession
    ship_package(spark)
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = mounted_folder(spark, "language-model")
    blocks = texts.select(F.col("text").cast("string")).mapInArrow(_counter(shards), _BLOCK)
    facts = save(blocks.groupBy("kind", "shard").applyInPandas(_merge_counts(folder, shards), _BLOCK), "word-facts")
    n_words, n_tokens = _sums(facts.where("kind = 'word-totals'").collect(), 6)[:2]
    of_pairs = discounts(*map(int, _sums(facts.where("kind = 'pair-totals'").collect(), 6)[2:]))
    codes = facts.where("kind not like '%-totals'").groupBy("shard").applyInPandas(_merge_words(folder, of_pairs), "counts binary")
    n = _sums(codes.collect(), 7)
    of_words = discounts(*map(int, n[2:6]))
    left = float((of_words * [n[2], n[3], n[6]]).sum() / max(1, n[1]))
    return {
        "folder": folder, "shards": shards, "tokens": int(n_tokens), "words": int(n_words), "pairs": int(n[1]),
        "pair_discounts": of_pairs, "word_discounts": of_words, "left": left,
    }


def _scorer(model: dict) -> Callable:
    def discount(counts: np.ndarray, by: np.ndarray) -> np.ndarray:
        return counts - np.append(0.0, by)[np.minimum(counts, 3).astype(np.int64)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, pair, code = (Shards(model["folder"], kind, model["shards"]) for kind in ("word", "pair", "code"))
        size = model["tokens"] + model["words"] + 1
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                words, first = tokens(part.column(1))
                counts = word.find(words)[:, 0]
                base = np.log10((counts + 1) / size)
                facts = code.find(words & ~_LOW, 3)
                before = np.roll(facts[:, :2], 1, axis=0)
                before[first[:-1]] = code.find(np.array([END & ~_LOW]), 3)[0, :2]
                lower = discount(facts[:, 2], model["word_discounts"]) / max(1, model["pairs"])
                lower += (model["left"] if model["pairs"] else 1.0) / (model["words"] + 1)
                higher = discount(pair.find(pair_keys(words, first))[:, 0], model["pair_discounts"]) / np.maximum(1, before[:, 0])
                smooth = np.log10(higher + np.where(before[:, 0] > 0, before[:, 1], 1.0) * lower)
                sums = [np.add.reduceat(x, first[:-1]) if len(first) > 1 else x for x in ((counts > 0).astype(np.int64), base, smooth)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(first)), *map(pa.array, sums)], names=["id", "n_tokens", "n_known", "base_score", "score"]
                )

    return score


def score_texts(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts under a fitted model.

    Returns for every row its id, n_tokens (words and the end), n_known (tokens
    seen in training), train_tokens, base_score (add-one unigram), score
    (Kneser-Ney bigram) and perplexity. Null texts score as empty: one end.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
    scored = rows.mapInArrow(_scorer(model), "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(model["tokens"]).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _held_out() -> Column:
    """A fixed seventh of the ids, whose texts are never counted."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model of all documents but a held-out seventh."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_language_model(docs.where(~_held_out()).select("text"))
    return score_texts(docs, model).withColumn("held_out", _held_out())
