"""Near-duplicate documents: MinHash candidates, confirmed links, connected groups.

1. Each text becomes its set of distinct five-word shingles, a signature of 240
   hash minima and 48 band keys of five minima each. Texts with equal sets fold
   into one class at once, so thousands of exact copies cost one row.
2. Classes that share a band key form a bucket. A bucket never emits all its
   pairs: its hub (the member with the most crowded buckets) is compared with every
   member, and the links found join members into groups. Only where a bucket still holds several groups, members
   outside its first group are compared with those of other groups, and the join
   itself drops pairs whose signature bits or parity maps differ too much. Every pair is thus
   compared or already connected.
3. A pair is checked on signatures first and then on the full sets, so a link
   always means a Jaccard similarity of at least the threshold.
4. Groups are the connected components of the links, found by alternating
   large-star and small-star steps.

A pair exactly at the threshold of 0.75 shares no band with probability 2e-6; at
0.8 it is 5e-9.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.shared import hash_words, mix, read_table, save
from fathom.session import ship_package

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 48, 5
THRESHOLD_PERCENT = 75
#: Signatures that agree in fewer minima than this cannot belong to a pair at the threshold (over five standard deviations off).
LEAST_AGREEMENT = 0.58
#: The same for the last bit of each minimum, which also agrees by chance in half of the others.
MOST_DIFFERENT_BITS = 56
#: Length of the parity map of a set, in 64-bit words.
PARITY_WORDS = 16
#: Members of a bucket that meet as many others in one group of a join; larger buckets are compared block by block.
BLOCK_ROWS = 2000

_SEEDS = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[: BANDS * BAND_ROWS] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (_SEEDS[BANDS * BAND_ROWS :] >> np.uint64(32)).astype(np.uint32)
_PLACES = mix(np.arange(101, 101 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its five-word shingles.

    A text of fewer words has its whole word sequence as the only member; one
    without words has none.
    """
    words, first = hash_words(column)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles += words[k : k + n] * _PLACES[k]
    shingles = mix(shingles)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            short = (words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([short], dtype=np.uint64))
        else:
            yield words[:0]


def signature(members: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a set."""
    folded = (members >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(folded), 1024):
        values = _FACTORS[:, None] * folded[at : at + 1024][None, :]
        values += _OFFSETS[:, None]
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return lowest


def parity_map(members: np.ndarray) -> np.ndarray:
    """For each place of a map, whether an odd number of members falls on it.

    Two maps differ in no more places than their sets differ in members, which
    rules out pairs for certain: at the threshold, sets of a and b members differ
    in at most (a + b) / 7.
    """
    size = 64 * PARITY_WORDS
    counts = np.bincount((members % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def band_keys(minima: np.ndarray) -> np.ndarray:
    rows = minima.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    return mix((rows * _PLACES[:BAND_ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _PLACES[0])


def _digest(members: np.ndarray) -> bytes:
    order = mix(np.arange(len(members), dtype=np.uint64) + np.uint64(1)) | np.uint64(1)
    pair = [np.uint64(len(members)) + (members * order).sum(dtype=np.uint64), (mix(members) * order).sum(dtype=np.uint64)]
    return np.array(pair, dtype=np.uint64).tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            sizes, digests, minima, bands, bits, parity = [], [], [], [], [], []
            for members in shingle_sets(part.column(1)):
                sizes.append(len(members))
                digests.append(_digest(members) if len(members) else None)
                m = signature(members)
                minima.append(m.astype(np.uint8).tobytes() if len(members) else None)
                bands.append(band_keys(m).tobytes() if len(members) else None)
                bits.append(np.packbits(np.pad(m & np.uint32(1), (0, 256 - len(m))).astype(bool)).view(np.int64))
                parity.append(parity_map(members))
            longs = pa.list_(pa.int64())
            columns = [pa.array(sizes, pa.int64()), *(pa.array(v, pa.binary()) for v in (digests, minima, bands)), pa.array(bits, longs), pa.array(parity, longs)]
            names = ["id", "doc", "n_shingles", "digest", "minima", "bands", "bits", "parity"]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), *columns], names=names)


def _split_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 4000):
            part = batch.slice(at, 4000)
            keys = np.frombuffer(b"".join(part.column(1).to_pylist()), dtype=np.int64)
            ids = np.repeat(part.column(0).to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], names=["key", "id"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = len(_FACTORS)
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint8).reshape(-1, width) for k in (2, 3))
        keep = (left == right).mean(axis=1) >= LEAST_AGREEMENT
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sets = [s.tobytes() for s in shingle_sets(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["id", "members"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            left, right = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
            both = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * both >= THRESHOLD_PERCENT * (len(left) + len(right) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The candidate pairs (a, b) whose full shingle sets are similar enough."""
    minima = classes.select("id", "minima")
    both = pairs.join(minima.toDF("b", "right"), "b").join(minima.toDF("a", "left"), "a").select("a", "b", "left", "right")
    likely = save(both.mapInArrow(_agreeing, "a long, b long"), "likely-pairs")
    if likely.isEmpty():
        return likely
    wanted = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = save(texts.join(wanted, "id", "left_semi").mapInArrow(_full_sets, "id long, members binary"), "shingle-sets")
    full = likely.join(sets.toDF("b", "right"), "b").join(sets.toDF("a", "left"), "a").select("a", "b", "left", "right")
    return save(full.mapInArrow(_confirmed, "a long, b long").distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has a link: columns id, component.

    Alternates large-star (each node hands its larger neighbours to the smallest
    one near it) and small-star (the same for its smaller neighbours) until the
    edges no longer change; they then form stars around the smallest ids. Only
    an edge count and checksum reach the driver. Null ids are ignored.
    """
    edges = save(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = save(large.where("u <> v").distinct(), "large-star")
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        edges = save(small.where("u > v").distinct(), "small-star")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("id", "component")
        before = state


def _pairs_with_hubs(buckets: DataFrame) -> DataFrame:
    """Each bucket's members paired with its hub: columns a, b.

    The hub is the member whose buckets hold the most rows in total, the smaller
    id in ties. Among edited copies of one text that is the copy with the fewest
    edits, which is the most similar to all others.
    """
    crowding = buckets.groupBy("id").agg(F.sum("members").alias("crowding"))
    hubs = buckets.join(crowding, "id").groupBy("key").agg((-F.max(F.struct("crowding", -F.col("id")))["col2"]).alias("hub"))
    pairs = buckets.join(hubs, "key").where("id <> hub")
    return pairs.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()


def _undecided(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of buckets whose members are in different groups.

    Columns are key, id, component, the bucket's lowest component, its number of
    blocks and the row's own block.
    """
    grouped = buckets.select("key", "id").join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    ends = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    return grouped.join(ends.where("low < high").drop("high"), "key").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))


def _differences(column: str, words: int) -> Column:
    """In how many bits a column of l and of r differ."""
    return sum((F.bit_count(F.col(f"l.{column}")[k].bitwiseXOR(F.col(f"r.{column}")[k])) for k in range(words)), F.lit(0))


def with_row_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``row_key``: the id, or for ids that several rows share, a hash of id and text. Rows without an id have none."""
    key = F.col(id_col).cast("long")
    repeated = docs.groupBy(key.alias("repeated")).agg(F.count("*").alias("n")).where("n > 1 and repeated is not null")
    found = docs.join(save(repeated.select("repeated"), "repeated-ids"), key == F.col("repeated"), "left")
    own = F.when(F.col("repeated").isNotNull(), F.xxhash64(key, F.col(text_col).cast("string"))).otherwise(key)
    return found.withColumn("row_key", own).drop("repeated")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns one row per input row with the id, ``n_shingles``, ``component_id``
    (the smallest id of its group) and ``kept`` (true for that smallest id).
    Null and empty texts are linked with nothing and kept. Rows without an id are
    never linked; they are kept with a null component. Rows that repeat an id
    each follow their own text. ``row_key`` (see ``with_row_keys``) tells them apart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    texts = with_row_keys(texts, "doc").select(F.col("row_key").alias("id"), "text", "doc")
    layout = "id long, doc long, n_shingles long, digest binary, minima binary, bands binary, bits array<long>, parity array<long>"
    sketches = save(texts.mapInArrow(_sketch, layout), "sketches")
    usable = sketches.where("id is not null and digest is not null")
    first = usable.groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "minima", "bands", "bits", "parity")).alias("first"), F.min("doc").alias("lowest"))
    classes = save(first.select("digest", "lowest", "first.*"), "classes")

    texts = texts.where("id is not null").select("id", "text")
    keys = classes.select("id", "bands").mapInArrow(_split_bands, "key long, id long")
    crowds = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = save(keys.join(crowds, "key"), "buckets")
    pairs = _pairs_with_hubs(buckets)
    links = _links(pairs, classes, texts)
    groups = connected_components(links)
    rest = save(_undecided(buckets, groups).join(classes.select("id", "n_shingles", "bits", "parity"), "id"), "undecided")
    if not rest.isEmpty():
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
        left = rest.where("component <> low").withColumn("other", every).alias("l")
        right = rest.withColumn("other", every).alias("r")
        met = (F.col("l.key") == F.col("r.key")) & (F.col("l.block") == F.col("r.other")) & (F.col("l.other") == F.col("r.block"))
        sizes = [F.col("l.n_shingles"), F.col("r.n_shingles")]
        alike = 100 * F.least(*sizes) >= THRESHOLD_PERCENT * F.greatest(*sizes)
        likely = _differences("bits", 4) <= MOST_DIFFERENT_BITS
        possible = 7 * _differences("parity", PARITY_WORDS) <= F.col("l.n_shingles") + F.col("r.n_shingles")
        new = (F.col("l.component") != F.col("r.component")) & ((F.col("r.component") == F.col("r.low")) | (F.col("l.id") < F.col("r.id")))
        near = left.join(right, met & new & alike & likely & possible)
        found = _links(near.select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct(), classes, texts)
        if not found.isEmpty():
            groups = connected_components(links.unionByName(found))

    placed = classes.select("digest", "id", "lowest").join(groups, "id", "left")
    placed = placed.select("digest", "lowest", F.coalesce("component", "id").alias("component"))
    if not classes.where("id <> lowest").isEmpty():
        smallest = placed.groupBy("component").agg(F.min("lowest").alias("smallest"))
        placed = placed.join(smallest, "component").withColumn("component", F.col("smallest"))
    found = sketches.select("id", "doc", "n_shingles", "digest").join(placed.select("digest", "component"), "digest", "left")
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc"))
    return found.select(
        F.col("doc").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"),
        F.col("id").alias("row_key"),
    )


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: keep the document with the smallest id of each near-duplicate group.

    Rows without an id or without words stay. Of rows that repeat an id, those
    with the text that is kept stay.
    """
    dropped = near_duplicates(docs).where("not kept").select("row_key").distinct()
    keyed = with_row_keys(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    return keyed.join(dropped, "row_key", "left_anti").select("row.*")
