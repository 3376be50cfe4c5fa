"""Rank documents for text items by the weighted terms they share.

The terms of all items form one Aho-Corasick automaton, which executors receive
by broadcast and run over the documents' text. Every term stands between two
spaces in the automaton and every separator of a text becomes a space, so only
whole terms match. There is no index of the documents: a first scan counts how
many documents hold each term, a second one scores them, and each task passes on
no more than its best documents per item.

Items are taken in blocks of bounded size, each with scans of its own, so neither
the driver nor an automaton ever holds more than one block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.shared import read_table, save
from fathom.session import ship_package

TOP = 20
#: Items times distinct terms of a block, each one cell of a matrix.
BLOCK_CELLS = 4_000_000
#: Texts scored together, and bytes searched together.
SLICE_ROWS, WINDOW_BYTES = 256, 1 << 20
#: Stands for a missing document id, so that such rows come last among equals.
NO_ID = np.iinfo(np.int64).max

#: Bytes of UTF-8 text: A-Z become a-z, what is neither letter, digit nor part of a longer character becomes a space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode().translate(PLAIN).split()


class ItemBlock:
    """Items with their distinct terms: the automaton, and how often each item has each term."""

    def __init__(self, items: list[tuple[int, list[bytes]]]) -> None:
        self.ids = [item for item, _ in items]
        terms = {term: k for k, term in enumerate(dict.fromkeys(t for _, found in items for t in found))}
        self.uses = np.zeros((len(terms), len(items)))
        self.automaton = ahocorasick.Automaton()
        for term, k in terms.items():
            self.automaton.add_word(f" {term.decode('latin-1')} ", k)
        self.automaton.make_automaton()
        for column, (_, found) in enumerate(items):
            for term, n in Counter(found).items():
                self.uses[terms[term], column] = n


def item_blocks(items: DataFrame, id_col: str, text_col: str, cells: int = BLOCK_CELLS) -> Iterator[ItemBlock]:
    """The distinct items in blocks of at most ``cells`` items times terms; one item alone may have more."""
    held, terms = [], set()
    for item, text in items.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).distinct().toLocalIterator():
        if not (found := terms_of(text)):
            continue
        if held and (len(held) + 1) * len(terms | set(found)) > cells:
            yield ItemBlock(held)
            held, terms = [], set()
        held.append((item, found))
        terms |= set(found)
    if held:
        yield ItemBlock(held)


def count_terms(texts: pa.Array, block: ItemBlock) -> tuple[np.ndarray, np.ndarray]:
    """How many terms each text has, and how often it has each term of the items."""
    parts = [(t or "").encode().translate(PLAIN) for t in texts.to_pylist()]
    ends = np.cumsum([len(p) + 1 for p in parts])
    joined = b" " + b" ".join(parts) + b" "
    blank = np.frombuffer(joined, dtype=np.uint8) == 32
    begins = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    lengths = np.bincount(np.searchsorted(ends, begins), minlength=len(parts))
    width = len(block.uses)
    counts = np.zeros(len(parts) * width, dtype=np.int64)
    at = 0
    while at < len(joined) - 1:
        end = joined.find(b" ", at + WINDOW_BYTES)
        end = end if end > 0 else len(joined) - 1
        hits = np.fromiter(block.automaton.iter(joined[at : end + 1].decode("latin-1")), dtype=[("end", np.int64), ("term", np.int64)])
        row = np.searchsorted(ends, hits["end"] + at - 1)
        cells, n = np.unique(row * width + hits["term"], return_counts=True)
        counts[cells] += n
        at = end
    return lengths, counts.reshape(len(parts), width)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def document_frequencies(docs: DataFrame, text_col: str, block: Broadcast) -> tuple[np.ndarray, int, int]:
    """How many texts hold each term of the block, how many hold any term at all, and the length of all texts in terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(block.value.uses) + 2, dtype=np.int64)
        for part in _slices(batches):
            lengths, counts = count_terms(part.column(0), block.value)
            totals += [*(counts > 0).sum(axis=0), (lengths > 0).sum(), lengths.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["place", "n"])

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(block.value.uses) + 2, dtype=np.int64)
    for place, n in found.collect():
        totals[place] = n
    return totals[:-2], int(totals[-2]), int(totals[-1])


def item_scores(lengths: np.ndarray, counts: np.ndarray, weights: np.ndarray, uses: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """The score of every text (row) for every item (column), in whole numbers.

    A term adds its weight times a share that rises with its occurrences and
    falls with the length of the text. Doubles hold the sums exactly up to 2^53;
    where an item has so many terms that it could pass that, integers do.
    """
    size = 75 + 25 * lengths * n_docs // max(1, n_terms)
    parts = weights * (1_000_000_000 * counts // (1000 * counts + 12 * size[:, None]))
    kind = np.float64 if (weights @ uses).max(initial=0) * 1e6 < 2**53 else np.int64
    return (parts.astype(kind) @ uses.astype(kind)).astype(np.int64)


def _best(found: np.ndarray, top: int) -> np.ndarray:
    """The first ``top`` of each item, by falling score and rising document id."""
    found = found[np.lexsort((found["doc"], -found["score"], found["item"]))]
    first = np.searchsorted(found["item"], found["item"])
    return found[np.arange(len(found)) - first < top]


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text", block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """The ``top`` documents of each item: item id, rank (from 1), document id and score.

    Documents that share no term with an item are not listed for it, so an item
    may have fewer rows or none. Equal scores go by ascending document id.
    Repeated documents are ranked each by itself; repeated items (same id and
    text) count once, and an id with several texts gives one ranking per text.
    Null texts have no terms. Rows without a document id come last among equals.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(int(NO_ID))), F.col(text_col).cast("string").alias(text_col))
    layout = f"item int, {item_id} long, {doc_id} long, score long"
    results = [save(_rank_block(texts, text_col, spark.sparkContext.broadcast(b), top, layout), "ranking") for b in item_blocks(items, item_id, text_col, block_cells)]
    ranked = reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], f"{layout}, rank int")
    return ranked.select(item_id, "rank", F.nullif(F.col(doc_id), F.lit(int(NO_ID))).alias(doc_id), "score")


def _rank_block(texts: DataFrame, text_col: str, block: Broadcast, top: int, layout: str) -> DataFrame:
    holding, n_docs, n_terms = document_frequencies(texts, text_col, block)
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], dtype=np.int64)
    row = np.dtype([("item", np.int64), ("doc", np.int64), ("score", np.int64)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, best = block.value.uses, np.zeros(0, dtype=row)
        floor_of = np.zeros(uses.shape[1], dtype=np.int64)
        for part in _slices(batches):
            scores = item_scores(*count_terms(part.column(1), block.value), weights, uses, n_docs, n_terms)
            place, item = np.nonzero((scores > 0) & (scores >= floor_of))
            new = np.zeros(len(place), dtype=row)
            new["item"], new["doc"], new["score"] = item, part.column(0).to_numpy()[place], scores[place, item]
            best = _best(np.concatenate([best, new]), top)
            full = np.flatnonzero(np.bincount(best["item"], minlength=len(floor_of)) == top)
            floor_of[full] = best["score"][np.searchsorted(best["item"], full, side="right") - 1]
        ids = pa.array([block.value.ids[k] for k in best["item"]], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(best["item"].astype(np.int32)), ids, pa.array(best["doc"]), pa.array(best["score"])], names=names)

    names = re.findall(r"(\w+) \w+", layout)
    order = Window.partitionBy("item").orderBy(F.desc("score"), names[2])
    return texts.mapInArrow(score, layout).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def benchmark_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents closest in wording to each benchmark item, for contamination reviews."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
