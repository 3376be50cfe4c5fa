"""Pack tokenised documents into training sequences of a fixed length.

The plan works on a histogram of piece lengths, not on documents: best-fit
decreasing places whole blocks of equal lengths at once, so planning costs the
same for a thousand documents as for a billion. Pieces then take their planned
places by joining on their rank within their length.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.shared import read_table, save
from fathom.session import ship_package

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Groups of letters, digits or signs with the space before them: the split of the 50k byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

_ENCODERS: dict[str, tiktoken.Encoding] = {}


def load_encoder(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of ``byte_bpe_50k``, once per worker process.

    It gives the same ids as the vocabulary's JSON file for the ``tokenizers``
    library, several times faster.
    """
    if folder not in _ENCODERS:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        _ENCODERS[folder] = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
    return _ENCODERS[folder]


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """Start and length of each piece; only the first may be shorter than ``most``."""
    first = length % most or most
    return [(0, min(first, length)), *((at, most) for at in range(first, length, most))]


def tokenize(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text", most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``most`` token ids from every whole text, each text closed by an end token.

    Columns: the id, row_number (tells rows of one id apart), piece, start, length, tokens (little-endian unsigned 32-bit
    ids) and ``task`` with ``task_rank``, the piece's place among those of its
    length in the task that made it. Null and empty texts give one end token.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen, row = load_encoder(tokenizer_dir), TaskContext.get().partitionId(), defaultdict(int), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for key, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_TOKEN).astype("<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), most)):
                        rows.append((key, (task << 40) + row, piece, start, length, ids[start : start + length].tobytes(), task, seen[length]))
                        seen[length] += 1
                    row += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)], names=names)

    names = ["id", "row_number", "piece", "start", "length", "tokens", "task", "task_rank"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    layout = "id long, row_number long, piece int, start long, length long, tokens binary, task int, task_rank long"
    return rows.mapInArrow(encode, layout).withColumnRenamed("id", id_col)


def plan_sequences(counts: dict[int, int], most: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns blocks (length, first_rank, last_rank, first_sequence, offset): the
    pieces of that length with these ranks go to consecutive sequences, each at
    the same offset. The number of blocks depends on the distinct lengths only.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms: list[int] = []
    blocks, opened = [], 0

    def put(length: int, rank: int, sequence: int, n: int, room: int) -> None:
        blocks.append((length, rank, rank + n - 1, sequence, most - room))
        if left := room - length:
            if left not in free:
                insort(rooms, left)
            free[left].append((sequence, n))

    for length in sorted(counts, reverse=True):
        rank, rest = 0, counts[length]
        while rest:
            place = bisect_left(rooms, length)
            if place < len(rooms):
                room = rooms[place]
                sequence, n = free[room].pop()
                used = min(n, rest)
                if used < n:
                    free[room].append((sequence + used, n - used))
                if not free[room]:
                    del free[room], rooms[place]
            else:
                room, sequence, used = most, opened, -(-rest // (most // length))
                opened += used
            put(length, rank, sequence, used, room)
            rank, rest = rank + used, rest - used
    return blocks


def assign_sequences(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces, filling as few sequences as best fit finds.

    Needs the columns length, task and task_rank of ``tokenize``; all others pass
    through. Only the histogram of lengths reaches the driver.
    """
    spark = pieces.sparkSession
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = save(per_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "length-counts")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    layout = "length long, first_rank long, last_rank long, first_sequence long, offset long"
    plan = spark.createDataFrame(plan_sequences(counts, most), layout)
    by_length = plan.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first_rank", "last_rank", "first_sequence", "offset"))).alias("blocks"))
    ranked = pieces.join(per_task.select("length", "task", "before"), ["length", "task"])
    ranked = ranked.withColumn("__rank", F.col("before") + F.col("task_rank"))
    placed = ranked.join(F.broadcast(by_length), "length")
    block = F.filter("blocks", lambda b: (b["first_rank"] <= F.col("__rank")) & (F.col("__rank") <= b["last_rank"]))[0]
    placed = placed.withColumn("__block", block)
    placed = placed.withColumn("sequence_id", F.col("__block.first_sequence") + F.col("__rank") - F.col("__block.first_rank"))
    return placed.withColumn("offset", F.col("__block.offset")).drop("__rank", "__block", "blocks", "before", "task", "task_rank")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = tokenize(read_table(spark, sf_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    pieces = save(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), "pieces")
    return assign_sequences(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pipeline stage: the token ids of every piece, with its sequence and its offset there.

    Copies of a document have the same doc_id and different row numbers. The
    sequences come in random order, each whole in one partition.
    """
    pieces = save(tokenize(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]), "pieces")
    placed = assign_sequences(pieces).select("doc_id", "row_number", "piece", "start", "length", "tokens", "sequence_id", "offset")
    order = F.xxhash64("sequence_id", F.lit("order"))
    return placed.withColumn("order", order).repartition("order").sortWithinPartitions("order", "sequence_id", "offset").drop("order")
