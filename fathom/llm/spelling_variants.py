"""Group words that differ by one letter, and trace rare spellings to the common one.

Two words that differ in one letter are equal once that letter is blanked out, and
a word with a letter too many is the other one once that letter is deleted. Every
word is therefore filed under one key for each letter blanked and for each letter
deleted, and under itself. Near words meet under a common key, each pair under
exactly one, so the work grows with the letters of all words and not with the pairs
of words. Keys are 128-bit hashes, so long words take no more room than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.shared import mix, read_table, save
from fathom.session import ship_package

#: Runs of Latin letters, those with accents included.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 6, 5
#: A near word is taken as the common form if it occurs this many times as often.
FORM_RATIO = 5
#: Letters whose keys are made at a time, and letters that one task takes. A longer word is taken alone.
WINDOW_LETTERS, TASK_LETTERS = 1 << 18, 1 << 21
#: What a word is filed as under a key: with a letter blanked, as itself, or with a letter deleted.
BLANKED, ITSELF, DELETED = 0, 1, 2
#: Stands for a blanked letter; no code point is as large.
BLANK = 0x1FFFFF


def words_of(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every word of every text as a row, A-Z lower-cased, beside the other columns. Null texts have none."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(WORD_PATTERN), F.lit(0))
    return docs.withColumn("word", F.explode(found)).drop(text_col).withColumn("word", F.translate("word", capitals, capitals.lower()))


def letter_values(letters: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two random values of each letter at its place in the word. A word's hashes are their sums."""
    first = mix((letters.astype(np.uint64) << np.uint64(40)) + at.astype(np.uint64) + np.uint64(1))
    return first, mix(first + np.uint64(0x9E3779B97F4A7C15))


def word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All keys of some words: the word's index, both halves of the key, and what the word is filed as."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(letters)) - np.repeat(ends - sizes, sizes)
    # Deleting any letter of a run of equal ones gives the same word, so only the first is deleted.
    run_start = np.ones(len(letters), dtype=bool)
    run_start[1:] = (letters[1:] != letters[:-1]) | (at[1:] == 0)
    halves = []
    for here, moved, blank in zip(letter_values(letters, at), letter_values(letters, at - 1), letter_values(np.full(len(at), BLANK), at), strict=True):
        upto, upto_moved = (np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(v, dtype=np.uint64)]) for v in (here, moved))
        whole = upto[ends] - upto[ends - sizes]
        deleted = upto[:-1] - upto[(ends - sizes)[owner]] + upto_moved[ends[owner]] - upto_moved[1:]
        halves.append(np.concatenate([whole[owner] - here + blank, whole, deleted[run_start]]).view(np.int64))
    kinds = np.repeat(np.array([BLANKED, ITSELF, DELETED], dtype=np.int8), [len(letters), len(sizes), run_start.sum()])
    return np.concatenate([owner, np.arange(len(sizes)), owner[run_start]]), halves[0], halves[1], kinds


def near_words(counts: DataFrame) -> DataFrame:
    """How many near words each word has, and the first of them: place, n_near, best.

    ``counts`` has distinct words and their places (word, place); the word of the smallest place comes first.
    Words without a near one are left out.
    """
    spark = counts.sparkSession
    ship_package(spark)

    def file_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, places = batch.column(0), batch.column(1).to_numpy()
            window = np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False)) // WINDOW_LETTERS
            cuts = [0, *(np.flatnonzero(np.diff(window)) + 1).tolist(), len(words)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                owner, first, second, kind = word_keys(words[start:end])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (first, second, kind, places[start:end][owner])], names=["first", "second", "kind", "place"])

    letters = counts.agg(F.sum(F.length("word").cast("long"))).first()[0] or 0
    spread = counts.select("word", "place").repartition(max(-(-letters // TASK_LETTERS), spark.sparkContext.defaultParallelism))
    keys = spread.mapInArrow(file_words, "first long, second long, kind byte, place long")

    # Under a key, all words with a blanked letter are near each other; those with a deleted letter are near the word that is the key itself.
    group = Window.partitionBy("first", "second")
    ordered = group.orderBy("kind", "place")
    met = keys.select(
        "place", "kind", F.count("*").over(group).alias("size"), F.min("kind").over(group).alias("top_kind"),
        F.lag("place").over(ordered).isNull().alias("is_top"), F.first("place").over(ordered).alias("top"), F.lead("place").over(ordered).alias("next"),
    )
    met = met.where((F.col("size") > 1) & (F.col("top_kind") != DELETED))
    near = met.select("place", F.when(F.col("kind") == DELETED, 1).otherwise(F.col("size") - 1).alias("n_near"), F.when(F.col("is_top"), F.col("next")).otherwise(F.col("top")).alias("best"))
    return near.groupBy("place").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def trace_roots(forms: DataFrame) -> DataFrame:
    """The last form reached from each word. ``forms`` has one row per word with a form (word, form).

    Every step looks twice as far ahead as the one before. As each form is
    several times as frequent as its word, chains are short.
    """
    reached = save(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = save(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.drop("moved")
        reached = reached.drop("moved")


def group_spellings(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """Frequent words with their common form. ``words`` has one row per occurrence in the column ``word``.

    Returns for each distinct word of at least ``min_letters`` letters and
    ``min_count`` occurrences: word, form (its most frequent near word, the first
    in code-point order among equals, if that occurs at least ``ratio`` times as
    often; else null), root (the last word reached by following forms), n, n_near
    and form_n. Two words are near if one inserted, deleted or replaced letter
    turns one into the other. Null words count for nothing.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, else forms could lead round in a circle")
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counts = save(counts, "word-counts")
    counts = save(counts.orderBy(F.desc("n"), "word").withColumn("place", F.monotonically_increasing_id()), "word-places")
    best = counts.select(F.col("place").alias("best"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = near_words(counts).join(best, "best")
    found = counts.join(near, "place", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = save(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "spellings")
    roots = trace_roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_spellings(words_of(read_table(spark, sf_dir, "documents").select("text")))
