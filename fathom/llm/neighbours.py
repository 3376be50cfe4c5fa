"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns each vector into 64 bits whose
Hamming distance follows the Euclidean one. Codes are split into four
substrings, each with an index of its own. By the pigeonhole principle, a code
within a radius of the query agrees with it in at least one substring up to a
quarter of that radius, so probing those buckets finds every such code. What is
found is ranked by exact distances. The radius is learned too: it holds nearly
all true neighbours that some sampled vectors have among all rows.

Vectors and queries meet in a grid of blocks; every block pair is one group with
bounded rows, whatever the values are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.shared import read_table, save
from fathom.session import ship_package

CODE_BITS, SUBSTRINGS = 64, 4
SAMPLE_ROWS, SAMPLE_QUERIES = 20_000, 100
#: Share of the sampled queries' true neighbours that the learned radius must hold.
COVERAGE = 0.99
#: Bytes of vectors and of queries that meet in one task.
ROW_BLOCK_BYTES, QUERY_BLOCK_BYTES = 128 << 20, 32 << 20


def learn_codes(sample: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """A centre and a rotation that make signs lose as little as possible (iterative quantisation).

    Vectors with fewer than 64 components are first spread over 64 by random
    directions; of longer ones the 64 strongest directions are used.
    """
    random, width = np.random.default_rng(11), sample.shape[1]
    centre = sample.mean(axis=0)
    moved = sample - centre
    if width >= CODE_BITS:
        basis = np.linalg.eigh(moved.T @ moved)[1][:, ::-1][:, :CODE_BITS]
    else:
        basis = random.normal(size=(width, CODE_BITS))
    projected = moved @ basis
    rotation = np.linalg.qr(random.normal(size=(CODE_BITS, CODE_BITS)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return centre, basis @ rotation


def encode(vectors: np.ndarray, centre: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Codes as one 16-bit number per substring."""
    return np.packbits((vectors - centre) @ directions > 0, axis=1).view(np.uint16)


def nearest(rows: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and Euclidean distances of the k nearest rows, ties to smaller ids."""
    gaps = np.sqrt(np.square(rows - query).sum(axis=1))
    if len(gaps) > k:
        near = np.flatnonzero(gaps <= np.partition(gaps, k - 1)[k - 1])
    else:
        near = np.arange(len(gaps))
    order = near[np.lexsort((ids[near], gaps[near]))][:k]
    return order, gaps[order]


def _code_distances(ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, directions: np.ndarray, k: int) -> Callable:
    """For each query, the k nearest rows of a task: their distance and in how many bits their codes differ."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, lengths = encode(queries, centre, directions), np.square(queries).sum(axis=1)
        gaps, bits = np.zeros((len(ids), 0)), np.zeros((len(ids), 0), dtype=np.int64)
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"]).astype(np.float64)
                new = lengths[:, None] + np.square(vectors).sum(axis=1) - 2 * queries @ vectors.T
                new[ids[:, None] == batch["id"].to_numpy()] = np.inf
                differ = np.bitwise_count(asked[:, None] ^ encode(vectors, centre, directions)).sum(axis=2, dtype=np.int64)
                gaps, bits = np.hstack([gaps, new]), np.hstack([bits, differ])
                best = np.argsort(gaps, axis=1)[:, :k]
                gaps, bits = np.take_along_axis(gaps, best, axis=1), np.take_along_axis(bits, best, axis=1)
        out = pd.DataFrame({"query": np.repeat(ids, gaps.shape[1]), "gap": gaps.ravel(), "bits": bits.ravel()})
        yield out[np.isfinite(out["gap"])]

    return measure


def learn_radius(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, directions: np.ndarray, k: int) -> int:
    """The Hamming radius that holds ``COVERAGE`` of the queries' true neighbours among all rows."""
    near = rows.select("id", "vector").mapInPandas(_code_distances(ids, queries, centre, directions, k), "query long, gap double, bits long")
    place = F.row_number().over(Window.partitionBy("query").orderBy("gap"))
    found = near.withColumn("place", place).where(F.col("place") <= k).agg(F.percentile("bits", F.lit(COVERAGE))).first()[0]
    return CODE_BITS if found is None else math.ceil(found)


class MultiIndex:
    """Binary codes indexed by each of their substrings."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = [np.argsort(part, kind="stable") for part in codes.T]
        self.buckets = [np.unique(part[order], return_index=True) for part, order in zip(codes.T, self.order, strict=True)]

    def probe(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The rows in all buckets that can hold a code within ``radius`` bits."""
        seen = np.zeros(len(self.codes), dtype=bool)
        each, extra = divmod(radius, SUBSTRINGS)
        for j, (values, first) in enumerate(self.buckets):
            near = np.bitwise_count(values ^ code[j]) < each + (j <= extra)
            seen[self.order[j][np.repeat(near, np.diff(first, append=len(seen)))]] = True
        return np.flatnonzero(seen)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        found = self.probe(code, radius)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]


def _search(centre: np.ndarray, directions: np.ndarray, radius: int, k: int) -> Callable:
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(queries):
            ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)
            index = MultiIndex(encode(vectors, centre, directions))
            asked = np.stack(queries["vector"]).astype(np.float64)
            for query, vector, code in zip(queries["id"], asked, encode(asked, centre, directions), strict=True):
                found = index.within(code, radius)
                found = found[ids[found] != query]
                near, gaps = nearest(vectors[found], ids[found], vector, k)
                out += [(query, i, g) for i, g in zip(ids[found[near]], gaps, strict=True)]
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    return search


def _all_blocks(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def search_nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10) -> DataFrame:
    """The k nearest other vectors of each query row, by Euclidean distance in double precision.

    Returns query_id, rank (from 1), the id and score (the distance), ties to the
    smaller id. Vectors that are null, all zero, or hold a null or non-finite
    component take no part, nor do rows without an id or with another number of
    components than most. Rows that repeat an id count once. Queries that find
    fewer than k within the learned radius are compared with all rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where("id is not null and vector is not null").where(usable)
    rows = save(rows.groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks")), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asks"))
    most = sizes.orderBy(F.desc("n"), "width").first()
    if most is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    rows = rows.where(F.size("vector") == most["width"])
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE_ROWS / most["n"]))
    drawn = rows.where(chance).limit(2 * SAMPLE_ROWS).select("id", "vector").collect() or rows.select("id", "vector").take(1)
    ids, sample = np.array([r["id"] for r in drawn]), np.array([r["vector"] for r in drawn], dtype=np.float64)
    centre, directions = learn_codes(sample)
    radius = learn_radius(rows, ids[:SAMPLE_QUERIES], sample[:SAMPLE_QUERIES], centre, directions, k)

    def blocks(n: int, limit: int) -> int:
        return max(1, math.ceil(8 * n * most["width"] / limit))

    row_blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks(most["n"], ROW_BLOCK_BYTES))
    query_blocks = blocks(most["asks"], QUERY_BLOCK_BYTES)
    row_block, query_block = (F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)) for n in (row_blocks, query_blocks))
    held = rows.select("id", "vector", row_block.alias("row_block"), _all_blocks(query_blocks).alias("query_block"))

    def compare(queries: DataFrame, reach: int) -> DataFrame:
        asked = queries.select("id", "vector", query_block.alias("query_block"), _all_blocks(row_blocks).alias("row_block"))
        grid = held.groupBy("row_block", "query_block").cogroup(asked.groupBy("row_block", "query_block"))
        found = grid.applyInPandas(_search(centre, directions, reach, k), "query_id long, id long, score double")
        place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
        ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
        return save(ranked.select("query_id", "rank", F.col("id").alias(id_col), "score"), "nearest")

    found = compare(rows.where("asks"), radius)
    complete = found.where(F.col("rank") == k).select("query_id")
    short = save(rows.where("asks").join(complete, F.col("id") == F.col("query_id"), "left_anti"), "short-of-neighbours")
    if radius >= CODE_BITS or short.isEmpty():
        return found
    return found.join(complete, "query_id", "left_semi").unionByName(compare(short, CODE_BITS))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return search_nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
