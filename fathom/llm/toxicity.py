"""Toxicity scores from gradient-boosted trees over a few dense features.

Features describe how a text talks, not which documents it resembles: density of
insults, how close they stand to a second-person pronoun, insults disguised with
digits or symbols, capitals, and punctuation. A second lexicon is learned from
the labelled sample, for languages and slang that the written one lacks. The
trees' raw margin becomes a probability by isotonic regression on labelled rows
that neither the trees nor the lexicon saw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.shared import hash_words, read_table, save, text_bytes
from fathom.session import ship_package

#: Insults in English, German, French and Spanish.
INSULTS = """
asshole bastard bitch clown coward creep crap cretin disgusting dumb dumbass failure filth filthy fool freak garbage
idiot idiotic idiots imbecile jerk liar loser losers lunatic maggot moron moronic morons parasite pathetic pig pigs
retard rubbish scum shit stupid trash ugly vermin worthless wretch
abschaum arschloch blöd blödmann dreck dumm dummkopf ekelhaft erbärmlich idioten schwein trottel versager wertlos
abruti connard crétin débile dégoûtant imbécile minable nul ordure pathétique pourriture salaud stupide
asqueroso basura escoria estúpido estúpida gilipollas idiota imbécil inútil patético patética payaso tonto
""".split()

#: Second-person pronouns in the same languages.
PRONOUNS = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split()

#: Characters that stand in for letters in disguised words.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

NEAR_WORDS = 5
#: The learned lexicon holds at most so many words, each in so many toxic texts and so many times likelier there.
LEARNED_WORDS, LEAST_TEXTS, LEAST_RATIO = 300, 3, 10
FEATURES = [
    "insult_density", "any_insult", "distinct_insults", "insult_near_pronoun", "disguised_insults",
    "capital_rate", "shouted_rate", "exclamation_rate", "punctuation_rate", "symbol_rate", "digit_rate", "log_words",
    "learned_density", "learned_distinct",
]

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LETTER[128:] = True


def _bare_words(column: pa.Array, decode: bool) -> pa.Array:
    """Texts with symbols removed and, on request, look-alike characters turned into letters."""
    data, bounds = text_bytes(column)
    table = np.arange(256, dtype=np.uint8)
    keep = _LETTER | (np.arange(256) <= 32)
    if decode:
        for sign, letter in LOOKALIKES.items():
            table[ord(sign)] = ord(letter)
            keep[ord(sign)] = True
    kept = keep[data]
    moved = np.concatenate([[0], np.cumsum(kept)])[bounds]
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(moved.astype(np.int64)), pa.py_buffer(table[data[kept]]))


def _hashes(words: list[str]) -> np.ndarray:
    return np.sort(hash_words(pa.array(words))[0])


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _distinct_per_text(words: np.ndarray, at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, word) pairs among the words at the given places."""
    owner = np.searchsorted(first, at, "right") - 1
    order = np.lexsort((words[at], owner))
    owner, word = owner[order], words[at][order]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])
    return owner[new], word[new]


def text_features(column: pa.Array, learned: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; null and empty texts give zeros.

    ``learned`` holds the sorted word hashes of the learned lexicon.
    """
    insults, pronouns = _hashes(INSULTS), _hashes(PRONOUNS)
    data, bounds = text_bytes(column)
    n_bytes = np.maximum(1, np.diff(bounds))
    plain, first = hash_words(_bare_words(column, decode=False))
    bad = np.isin(plain, insults)
    decoded, first_decoded = hash_words(_bare_words(column, decode=True))
    n_words = np.diff(first)
    hits = _per_text(bad, first)
    at, you = np.flatnonzero(bad), np.flatnonzero(np.isin(plain, pronouns))
    near = np.zeros(len(plain), dtype=bool)
    if len(at) and len(you):
        place = np.searchsorted(you, at)
        for k in (np.maximum(place - 1, 0), np.minimum(place, len(you) - 1)):
            same = np.searchsorted(first, you[k], "right") == np.searchsorted(first, at, "right")
            near[at[same & (np.abs(you[k] - at) <= NEAR_WORDS)]] = True
    distinct = np.bincount(_distinct_per_text(plain, at, first)[0], minlength=len(column))
    known = np.flatnonzero(np.isin(plain, learned))
    n_learned = np.bincount(_distinct_per_text(plain, known, first)[0], minlength=len(column))
    capital = (data >= 65) & (data <= 90)
    shouted = capital[1:] & capital[:-1]
    marks = {
        "exclamation": data == ord("!"),
        "punctuation": np.isin(data, np.frombuffer(b".,;:?!'\"-()", dtype=np.uint8)),
        "symbol": np.isin(data, np.frombuffer(b"#*$%&|<>@^~_=+", dtype=np.uint8)),
        "digit": (data >= 48) & (data <= 57),
    }
    return np.stack(
        [
            hits / np.maximum(1, n_words), hits > 0, distinct, _per_text(near, first),
            np.maximum(0, _per_text(np.isin(decoded, insults), first_decoded) - hits),
            _per_text(capital, bounds) / n_bytes, _per_text(np.append(shouted, False)[: len(data)], bounds) / n_bytes,
            *(_per_text(flags, bounds) / n_bytes for flags in marks.values()), np.log1p(n_words),
            np.bincount(np.searchsorted(first, known, "right") - 1, minlength=len(column)) / np.maximum(1, n_words), n_learned,
        ],
        axis=1,
    ).astype(np.float64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (text, label) rows, in how many toxic and clean texts each word occurs, by batch."""
    for batch in batches:
        words, first = hash_words(_bare_words(batch.column(0), decode=False))
        owner, word = _distinct_per_text(words, np.arange(len(words)), first)
        toxic = batch.column(1).to_numpy()[owner] == 1
        distinct, place = np.unique(word, return_inverse=True)
        counts = [np.bincount(place[flags], minlength=len(distinct)) for flags in (toxic, ~toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *map(pa.array, counts)], names=["word", "toxic", "clean"])


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that mark toxic texts, from a bounded sample of (text, label) rows."""
    n_toxic, n_clean = labelled.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0.0))).first()
    counts = labelled.mapInArrow(_word_counts, "word long, toxic long, clean long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") >= LEAST_TEXTS)
    ratio = (F.col("toxic") + 0.5) / (n_toxic + 1) / ((F.col("clean") + 0.5) / (n_clean + 1))
    best = counts.where(ratio >= LEAST_RATIO).orderBy((F.col("toxic") * F.log(ratio)).desc(), "word").limit(LEARNED_WORDS)
    return np.sort(np.array([r["word"] for r in best.select("word").collect()], dtype=np.int64).view(np.uint64))


def text_digest(text: Column) -> Column:
    """What equal texts share; a null text counts as empty."""
    return F.md5(F.coalesce(text.cast("string"), F.lit("")).cast("binary"))


def featurize(texts: DataFrame, learned: np.ndarray) -> DataFrame:
    """The id of every (text, id) row with the features of its whole text."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                columns = text_features(part.column(0), learned).T
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *map(pa.array, columns)], names=["id", "text_md5", *FEATURES])

    rows = texts.select("text", "id", text_digest(F.col("text")))
    return save(rows.mapInArrow(features, "id long, text_md5 string, " + ", ".join(f"{f} double" for f in FEATURES)), "toxicity-features")


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_training_rows: int = 200_000,
    trees: int = 12,
    depth: int = 3,
) -> DataFrame:
    """Score the whole text of every row between 0 and 1: columns id, text_md5, score and predicted (0 or 1).

    ``labels`` (id, label) may cover some documents; ids that are null or carry
    both labels are left out. The trees fit on a hash sample of at most about
    ``max_training_rows`` labelled rows. Without both kinds of label every score
    is the share of positive labels (0 if there are none). Null and empty texts
    are scored like any other, from all-zero features.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).cast("long").alias("id"))
    marked = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("id"))
    marked = marked.agg(F.min(label_col).cast("double").alias("label"), F.max(label_col).alias("top")).where("label = top and id is not null").drop("top")
    total = marked.count()
    part = F.pmod(F.xxhash64("id", F.lit("toxicity sample")), F.lit(1_000_000))
    chosen = marked.withColumn("part", part).where(F.col("part") < int(1_000_000 * min(1.0, max_training_rows / max(1, total))))
    labelled = save(texts.join(chosen, "id").dropDuplicates(["id"]), "toxicity-labelled")
    features = featurize(texts, learn_lexicon(labelled.where("part % 4 > 1").select("text", "label")))
    rows = save(features.dropDuplicates(["id"]).join(labelled.select("id", "label", "part"), "id"), "toxicity-sample")
    total, positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if positive in (0, total):
        share = positive / total if total else 0.0
        return features.select(F.col("id").alias(id_col), "text_md5", F.lit(share).alias("score"), F.lit(int(share >= 0.5)).alias("predicted"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    sample = assembler.transform(rows).select("features", "label", (F.col("part") % 4 == 0).alias("calibrates"))
    fitting = sample.where("not calibrates")
    if fitting.select("label").distinct().count() < 2:
        fitting = sample
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, maxBins=64, seed=7).fit(fitting)
    margin = vector_to_array("rawPrediction")[1]
    held = sample.where("calibrates")
    margins = model.transform(sample if held.isEmpty() else held).select(margin.alias("margin"), "label")
    # Texts of equal features share a margin. One weighted row for each keeps them from meeting in one task.
    points = margins.groupBy("margin").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="margin", weightCol="weight").fit(points)
    scored = model.transform(assembler.transform(features)).select("id", "text_md5", margin.alias("margin"))
    scored = curve.transform(scored).select(F.col("id").alias(id_col), "text_md5", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _held_out() -> Column:
    """A fixed fifth of the ids, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A calibrated toxicity score for every document, marking those held out from training."""
    labels = read_table(spark, sf_dir, "labels").where(~_held_out())
    scored = score_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: documents with a toxicity score of 0.5 or more go; all others stay whole.

    Each row is judged by its own text, whatever its id.
    """
    labels = read_table(spark, sf_dir, "labels").where(~_held_out())
    rejected = score_toxicity(docs, labels).where("predicted = 1").select("text_md5").distinct()
    return docs.join(rejected, text_digest(F.col("text")) == F.col("text_md5"), "left_anti")
