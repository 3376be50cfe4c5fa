"""Mix sources to target weights by Poisson replication.

Every document gets a number of copies drawn from a Poisson distribution whose
mean is its source's target repetition rate. The draw inverts the distribution
at a number hashed from the document's id and a seed, so a rerun, a retried task
or another cluster gives the same corpus. Copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.shared import read_table, save

#: Rates above this are drawn as a sum of equal parts, which keeps exp(-rate) far from zero.
LARGEST_PART = 8.0
#: Terms of the distribution that are inverted; a part exceeds them with probability below 1e-20.
TERMS = 48


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)


def poisson_copies(rate: Column, key: Column, seed: int) -> Column:
    """Invert the Poisson distribution with mean ``rate`` at a number hashed from ``key``."""
    parts = F.ceil(rate / LARGEST_PART).cast("int")
    mean = rate / F.greatest(parts, F.lit(1))

    def step(state: Column, k: Column) -> Column:
        beyond = F.struct(
            (state["left"] - state["p"]).alias("left"), (state["p"] * state["mean"] / (k + 1)).alias("p"),
            state["mean"].alias("mean"), (state["n"] + 1).alias("n"),
        )
        return F.when(state["left"] < state["p"], state).otherwise(beyond)

    def draw(part: Column) -> Column:
        start = F.struct(
            uniform(key, F.lit(seed), part).alias("left"), F.exp(-mean).alias("p"), mean.alias("mean"), F.lit(0).alias("n")
        )
        return F.aggregate(F.sequence(F.lit(0), F.lit(TERMS - 1)), start, step)["n"]

    whole = F.transform(F.sequence(F.lit(1), F.greatest(parts, F.lit(1))), draw)
    return F.when(rate > 0, F.aggregate(whole, F.lit(0), lambda a, n: a + n)).otherwise(0)


def tempered_weights(docs: DataFrame, source_col: str = "source", exponent: float = 0.5) -> DataFrame:
    """Weights (source, weight) proportional to each source's size to a power: 1 keeps the mix, 0 levels it."""
    return docs.groupBy(source_col).agg(F.pow(F.count("*").cast("double"), F.lit(exponent)).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """Replicate documents so that each source has its share of the mix, in global random order.

    ``weights`` has one row per source with the source and ``weight``; sources
    without a positive weight are left out, and a null source is a source of its
    own. ``size`` is the expected number of documents (as many as come in, if not
    given). Returns the input columns with ``copy`` (from 0) and ``shuffle_key``,
    sorted by that key within partitions chosen by its hash; both replace input
    columns of the same name. Rows that repeat an id get equally many copies; rows
    without an id draw by their other columns.
    """
    counts = docs.groupBy(source_col).agg(F.count("*").alias("n"))
    given = weights.where("weight > 0").select(F.col(source_col).alias("__source"), "weight")
    sized = counts.join(given, F.col(source_col).eqNullSafe(F.col("__source")))
    total, all_weight = sized.select(F.sum("n"), F.sum("weight")).first()
    rates = sized.select("__source", (F.col("weight") * float(size or total or 0) / F.lit(all_weight or 1.0) / F.col("n")).alias("__rate"))
    # Read back from storage, the rates have a known size: Spark sends them to the documents if that is small.
    rates = save(rates, "source-rates")
    kept = [c for c in docs.columns if c not in ("copy", "shuffle_key")]
    rated = docs.select(*kept).join(rates, F.col(source_col).eqNullSafe(F.col("__source")))
    key = F.coalesce(F.xxhash64(id_col) + F.when(F.col(id_col).isNotNull(), 0), F.xxhash64(*kept))
    copies = rated.withColumn("__n", poisson_copies(F.col("__rate"), key, seed)).where("__n > 0")
    spread = copies.select(*kept, key.alias("__key"), F.explode(F.sequence(F.lit(0), F.col("__n") - 1)).alias("copy"))
    keyed = spread.withColumn("shuffle_key", F.xxhash64("__key", "copy", F.lit(seed), F.lit("order"))).drop("__key")
    return keyed.repartition("shuffle_key").sortWithinPartitions("shuffle_key", "copy")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus with source sizes tempered to their square root, shuffled for training."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(docs, tempered_weights(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: the same mix over what earlier stages kept, with the columns of documents."""
    return mix_sources(docs, tempered_weights(docs)).select(*docs.columns)
