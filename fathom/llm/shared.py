"""Tables in shared storage, and words of whole texts as hashes.

The hashing helpers run inside tasks on one Arrow batch at a time. They work on
the bytes of all texts of a batch at once, in windows of bounded size, so a very
long text costs no more memory than many short ones.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fathom.session import ensure_checkpoint_dir

WINDOW_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A new path below the folder that all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the steps
    that made the table.
    """
    spark = df.sparkSession
    path = shared_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mounted_folder(spark: SparkSession, purpose: str) -> str:
    """A new shared folder as a plain path, for files that workers map into memory."""
    parsed = urlparse(shared_path(spark, purpose))
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need spark.checkpoint.dir on a mounted shared folder, not {parsed.scheme}://")
    os.makedirs(parsed.path)
    return parsed.path


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


#: White space that ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True

#: A random value per byte; A-Z share those of a-z, and white space adds nothing.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
BYTE_VALUES[SPACES] = 0

_BASE = np.uint64(0xD6E8FEB86659FD93)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(4096)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (one more at the end)."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if len(column) == 0 or data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _window_end(data: np.ndarray, at: int) -> int:
    """The end of a window from ``at`` that cuts no word, however long the word is."""
    size = WINDOW_BYTES
    while at + size < len(data):
        gaps = np.flatnonzero(SPACES[data[at : at + size]])
        if len(gaps):
            return at + int(gaps[-1]) + 1
        size *= 2
    return len(data)


def hash_words(column: pa.Array, values: np.ndarray = BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each lower-cased word, and the index of each text's first word (one more at the end).

    A word is a run of characters other than white space. Null texts have none.
    """
    global _POWERS
    data, bounds = text_bytes(column)
    starts, hashes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    at = 0
    while at < len(data):
        end = _window_end(data, at)
        part = data[at:end]
        inside = ~SPACES[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, end)] - at
        first[cuts] = inside[cuts]
        begin = np.flatnonzero(first)
        if len(begin):
            lengths = np.diff(np.append(begin, len(part)))
            place = np.arange(begin[0], len(part)) - np.repeat(begin, lengths)
            if (longest := int(lengths.max())) > len(_POWERS):
                _POWERS = _powers(2 * longest)
            sums = np.add.reduceat(values[part[begin[0] :]] * _POWERS[place], begin - begin[0])
            starts.append(begin + at)
            hashes.append(mix(sums))
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)
