"""Prepare a text corpus for training: filter, de-duplicate, clean, mix and pack.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before kept, and returns a table. ``sf_dir`` is the folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathom.llm.mixing import mix_to_weights
from fathom.llm.near_duplicates import keep_one_of_each_group
from fathom.llm.packing import pack_into_sequences
from fathom.llm.secret_scan import redact_live_secrets
from fathom.llm.shared import read_table, save
from fathom.llm.toxicity import drop_toxic_documents

STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact_live_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing each result in shared storage for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
