"""Label codings of the input tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(value: Column) -> Column:
    """A string without white space of any kind at either end."""
    return F.trim(value, F.lit(" \t\n\x0b\f\r"))


def polarity_label(polarity: Column) -> Column:
    """Flare sample class: 'pos' is 1 and 'neg' is 0, trimmed and in any case."""
    p = F.lower(strip(polarity))
    return F.when(p == "pos", F.lit(1)).when(p == "neg", F.lit(0)).cast("int")


def risk_score_label(score_text: Column) -> Column:
    """Binary risk label: 'High' is 1, 'Low' and 'Medium' are 0 (trimmed, exact case)."""
    t = strip(score_text)
    return F.when(t == "High", F.lit(1)).when(t.isin("Low", "Medium"), F.lit(0)).cast("int")


def diagnosis_label(diagnosis: Column) -> Column:
    """Tumour label: malignant 'M' is +1 and benign 'B' is -1, trimmed and in any case."""
    d = F.upper(strip(diagnosis))
    return F.when(d == "M", F.lit(1)).when(d == "B", F.lit(-1)).cast("int")


def normalized_diagnosis(diagnosis: Column) -> Column:
    d = F.upper(strip(diagnosis))
    return F.when(d.isin("M", "B"), d)
