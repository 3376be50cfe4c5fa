"""Credentials in documents, told apart by who else uses the same value.

A value that many repositories of several owners contain is a copied example; any
other value looks like a live credential, however often its owner uses it. Only hashes of the
values leave the tasks that read the texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.shared import read_table, save
from fathom.session import ship_package

#: A match's value is its last group, which must have at least the given number of characters.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
BASE_KINDS = {"assign": (ASSIGN, 12), "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18), "hex": (re.compile(r"([0-9a-f]{16,})"), 16)}
#: Formats of credentials in public use, beyond the three base kinds.
MORE_KINDS = {
    "github": (re.compile(r"(gh[pousr]_[A-Za-z0-9]{36,})"), 40),
    "slack": (re.compile(r"(xox[abprs]-[A-Za-z0-9-]{10,})"), 15),
    "jwt": (re.compile(r"(eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})"), 28),
    "pem": (re.compile(r"(-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)"), 60),
}
KINDS = BASE_KINDS | MORE_KINDS
#: Text that every match of a kind holds; a text without it is not searched for that kind.
MARKS = {"access": "AKIA", "github": "gh", "slack": "xox", "jwt": "eyJ", "pem": "PRIVATE KEY"}

LAYOUT = "kind string, start int, end int, value_start int, value_end int, value_hash string"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32()), ("value_end", pa.int32()), ("value_hash", pa.string())])


def find_secrets(text: str | None) -> list[dict]:
    """All spans of a whole text by start and kind, in code points, with ends exclusive.

    A bare number, such as an account number, also has the form of a hex value. It
    is reported without a hash, so it is never taken for a live credential.
    """
    found = []
    if not text:
        return found
    lowered = text.lower()
    for order, (kind, (pattern, least)) in enumerate(KINDS.items()):
        if kind == "assign" and not any(w in lowered for w in ASSIGN_WORDS) or MARKS.get(kind, "") not in text:
            continue
        for m in pattern.finditer(text):
            value = m[pattern.groups]
            if len(value) >= least:
                digest = None if kind == "hex" and value.isdigit() else hashlib.sha256(value.rstrip(".").encode()).hexdigest()
                places = (m.start(), m.end(), m.start(pattern.groups), m.end(pattern.groups))
                found.append((m.start(), order, dict(zip(_SPAN.names, (kind, *places, digest), strict=True))))
    return [x[2] for x in sorted(found, key=lambda x: x[:2])]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [find_secrets(t.as_py()) for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(spans, pa.list_(_SPAN))], names=[*batch.schema.names[1:], "spans"])


def value_ownership(found: DataFrame, most_owners: int = 1, most_repositories: int = 20) -> DataFrame:
    """Distinct repositories and owners of each value, over the whole corpus.

    ``found`` has value_hash, repository and owner. A value is ``live`` (looks
    like a real credential) unless more than ``most_owners`` owners and more than
    ``most_repositories`` repositories contain it. Unknown owners count as one.
    """
    per_owner = found.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("n")).groupBy("value_hash", "owner").agg(F.count("*").alias("n"))
    per_value = per_owner.groupBy("value_hash").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))
    return per_value.withColumn("live", (F.col("n_owners") <= most_owners) | (F.col("n_repositories") <= most_repositories))


def scan_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """Find credentials in whole texts and judge each by its corpus-wide ownership.

    Returns every input row with its columns except the text, plus ``spans`` (an
    array of kind, start, end, value_start, value_end, value_hash, in order) and
    ``live_values`` (hashes of its values that are no copied examples; empty if it has none).
    Null and empty texts have no spans. These result columns replace input
    columns of the same name. Repeated rows stay, and count once as a repository.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text_col, "spans", "live_values", "row_key")]
    rows = docs.select(F.col(text_col).cast("string").alias("__text"), *kept)
    layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    scanned = rows.mapInArrow(_scan, f"{layout}, spans array<struct<{LAYOUT.replace(' ', ':').replace(',:', ',')}>>")
    scanned = save(scanned.withColumn("row_key", F.monotonically_increasing_id()), "secret-spans")
    found = scanned.select(
        "row_key", F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"), F.explode(F.array_distinct("spans.value_hash")).alias("value_hash")
    )
    found = found.where("value_hash is not null")
    live = found.join(value_ownership(found).where("live").select("value_hash"), "value_hash")
    by_row = live.groupBy("row_key").agg(F.sort_array(F.collect_list("value_hash")).alias("live_values"))
    out = scanned.join(by_row, "row_key", "left")
    return out.select(*kept, "spans", F.coalesce("live_values", F.array().cast("array<string>")).alias("live_values"))


def spans_of(kinds: list[str]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(kinds))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credential spans of every document, with how many values look live."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    found = scan_secrets(docs)
    counts = [F.size(spans_of([kind])).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_list(spans_of(list(BASE_KINDS))), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
        F.size("live_values").cast("long").alias("n_live"),
    )


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, live in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if live:
                out, at = [], 0
                for s in sorted(find_secrets(text), key=lambda s: s["value_start"]):
                    if s["value_hash"] in live and s["value_end"] > at:
                        out += [text[at : s["value_start"]], "[secret]" if s["value_start"] >= at else ""]
                        at = s["value_end"]
                text = "".join(out) + text[at:]
            texts.append(text)
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *batch.columns[2:]], names=["text", *batch.schema.names[2:]])


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: replace credentials that look live by ``[secret]``; every document stays.

    Widely copied example values are left as they are. ``n_chars`` follows the new text.
    Each row is treated by its own text, whatever its id.
    """
    text_key = F.md5(F.col("text").cast("binary"))
    scanned = scan_secrets(docs.select("doc_id", "source", "text", text_key.alias("text_key")))
    live = scanned.where(F.size("live_values") > 0).groupBy("text_key").agg(F.first("live_values").alias("__live"))
    rest = [F.col(c).alias(f"c{k}") for k, c in enumerate(docs.columns)]
    rows = docs.select("text", *rest).join(live, text_key == F.col("text_key"), "left").drop("text_key")
    rows = rows.select("text", "__live", *[f"c{k}" for k in range(len(rest))])
    layout = ", ".join(["text string", *(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[2:])])
    out = rows.mapInArrow(_redact, layout)
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("text").isNotNull(), F.length("text").cast("long"))}
    return out.select(*[changed.get(c, F.col(f"c{k}")).alias(c) for k, c in enumerate(docs.columns)])
