"""Column expressions shared by the jobs."""

from fathom.functions.hashing import hash_bucket, hash_unit, portable_hash
from fathom.functions.numeric import all_finite, finite_or_null, safe_div
from fathom.functions.labels import diagnosis_label, polarity_label, risk_score_label

__all__ = [
    "portable_hash",
    "hash_unit",
    "hash_bucket",
    "safe_div",
    "finite_or_null",
    "all_finite",
    "polarity_label",
    "risk_score_label",
    "diagnosis_label",
]
