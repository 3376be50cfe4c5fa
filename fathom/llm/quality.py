"""Quality rules: plain counts of a text, and a likelihood ratio against trusted texts.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials
over the buckets, one from trusted documents and one from the whole corpus, give
each bucket a log-likelihood ratio. A text's score is the mean ratio of its
features, so long and short texts compare, and the same threshold decides for
every document. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.shared import read_table, save

SPACE = r"[\x20\x09-\x0D]+"
BUCKETS = 8192
#: Points at which the score distributions of both kinds are compared.
QUANTILES = 1000
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def pairwise(hashes: Column, n: int) -> Column:
    """One hash per run of ``n`` neighbouring elements."""
    size = F.greatest(F.size(hashes) - (n - 1), F.lit(0))
    out = F.slice(hashes, 1, size)
    for k in range(2, n + 1):
        out = F.zip_with(out, F.slice(hashes, k, size), lambda a, b: F.xxhash64(a, b))
    return out


def repeated_words(windows: Column) -> Column:
    """How many words lie in three-word windows that occur more than once.

    Texts with a repeated window sort their windows as single numbers: the hash
    above, the place below in as many bits as the text needs.
    """

    def places(bound: Column) -> Column:
        bits = bound["bits"]
        marked = F.transform(bound["windows"], lambda w, i: shift_left(w, bits) + i)

        def of_equal(found: Column) -> Column:
            same = F.zip_with(found, F.slice(found, 2, F.size(found)), lambda x, y: x.isNotNull() & shift_right(x, bits).eqNullSafe(shift_right(y, bits)))
            return bind(same, lambda s: F.filter(found, lambda x, i: F.get(s, i) | ((i > 0) & F.get(s, i - 1))))

        place = shift_left(F.lit(1).cast("long"), bits) - 1
        return F.sort_array(F.transform(bind(F.sort_array(marked), of_equal), lambda x: x.bitwiseAND(place)))

    def covered(at: Column) -> Column:
        following = F.slice(at, 2, F.size(at))
        return F.aggregate(F.zip_with(at, following, lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))), F.lit(0).cast("long"), lambda s, x: s + x)

    bound = F.struct(windows.alias("windows"), F.length(F.bin(F.size(windows))).alias("bits"))
    heavy = bind(bind(bound, places), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), heavy).otherwise(0).cast("long")


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and ``features`` (hash buckets)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumn("__words", words_of(F.col(text_col)))
    hashed = split.select(
        *docs.columns,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.transform("__words", lambda w: F.xxhash64(w)).alias("__hashes"),
    )
    pairs = hashed.withColumn("__pairs", pairwise(F.col("__hashes"), 2)).withColumn("__windows", pairwise(F.col("__hashes"), 3))
    buckets = F.transform(F.concat("__hashes", "__pairs"), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("short"))
    done = pairs.withColumn("n_repeat_words", repeated_words(F.col("__windows"))).withColumn("features", buckets)
    return done.drop("__hashes", "__pairs", "__windows")


def with_labels(rows: DataFrame, marked: DataFrame) -> DataFrame:
    """Add ``good`` from the labels (id, good: 1 or 0) to rows with an ``id`` and a distinct ``place``, null without a label.

    Only ids and places are shuffled. The labels come back as bits, up to 64 places in one row, which is little enough
    to send to every task; so the features stay where they are.
    """
    bit = shift_left(F.lit(1).cast("long"), F.pmod("place", F.lit(64)).cast("int"))
    flags = [F.bit_or(F.when(F.col("good") == value, bit).otherwise(0)).alias(name) for name, value in (("__good", 1), ("__poor", 0))]
    block = shift_right(F.col("place"), F.lit(6)).alias("__block")
    found = rows.select("id", "place").join(marked, "id").groupBy(block).agg(*flags)
    at = F.pmod("place", F.lit(64)).cast("int")
    good = F.when(F.getbit("__good", at) == 1, 1).when(F.getbit("__poor", at) == 1, 0)
    return rows.withColumn("__block", block).join(F.broadcast(found), "__block", "left").select(*rows.columns, good.alias("good"))


def bucket_ratios(counted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each bucket: trusted documents (``good`` is 1) against the whole corpus, by their ``features``."""
    trusted = F.when(F.col("good") == 1, 1).alias("trusted")
    counts = counted.select(F.explode_outer("features").alias("bucket"), trusted).groupBy("bucket").agg(F.count("*"), F.count("trusted"))
    counts = counts.where("bucket is not null")
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for bucket, n, n_trusted in counts.collect():
        raw[bucket] += n
        target[bucket] += n_trusted
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def mean_ratio(ratios: np.ndarray) -> Column:
    """The mean ratio of a text's features, null if it has none."""
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    total = F.aggregate("features", F.lit(0.0), lambda s, b: s + F.get(table, b))
    return F.when(F.size("features") > 0, total / F.size("features"))


def best_threshold(good: list[float], poor: list[float]) -> float:
    """The middle of the range of scores that best separates two samples of quantiles."""
    if not good or not poor:
        return min(good, default=float("-inf"))
    points = np.unique(np.concatenate([good, poor]))
    middles = (points[1:] + points[:-1]) / 2
    if not len(middles):
        return float(points[0])
    gain = np.searchsorted(np.sort(poor), middles) / len(poor) - np.searchsorted(np.sort(good), middles) / len(good)
    best = np.flatnonzero(gain >= gain.max() - 1e-9)
    return float((points[best[0]] + points[best[-1] + 1]) / 2)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """Judge the whole text of every row.

    Returns the id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than 50 words, or over half of them in repeated three-word
    windows), score (length-normalised likelihood ratio) and kept. A row is kept
    if it passes the base rules and its score reaches the threshold, which comes
    from all labelled documents (id, 1 good or 0 poor) that pass them. Null and empty
    texts fail. Without good labels all texts that pass the base rules are kept.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("good"), F.max(label_col).alias("top"))
    marked = marked.where("good = top and id is not null").select("id", "good")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    numbered = text_counts(rows).drop("text").withColumn("base_failed", failed).withColumn("place", F.monotonically_increasing_id())
    counted = with_labels(save(numbered, "quality-counts"), marked)
    scored = counted.withColumn("score", mean_ratio(bucket_ratios(counted)))

    judged = scored.where("good is not null").withColumn("score", F.when(~F.col("base_failed"), F.col("score")))
    points = [k / QUANTILES for k in range(QUANTILES + 1)]
    spread = judged.groupBy("good").agg(F.percentile_approx("score", points, 10_000).alias("points"))
    found = {r["good"]: r["points"] or [] for r in spread.collect()}
    threshold = best_threshold(found.get(1, []), found.get(0, [])) if found.get(1) else float("-inf")

    kept = ~F.col("base_failed") & (F.col("score") >= threshold)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score"]
    return scored.select(F.col("id").alias(id_col), *counts, F.coalesce(kept, F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document, against those labelled as good."""
    return score_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
