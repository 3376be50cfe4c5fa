"""Quantile sketches that can be stored and merged.

A sketch takes a few kilobytes however many values it has seen. New data only
needs a sketch of its own: merged with those stored before, it gives the
quantiles of everything without another look at old rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.numeric import finite_or_null

#: Size parameter of a sketch; quantiles are off by about 1% of the ranks at 200 and by less with more.
ACCURACY = 1000


def column_sketches(df: DataFrame, cols: list[str], by: list[str] | None = None, accuracy: int = ACCURACY) -> DataFrame:
    """One sketch per group and column over its finite values: the group columns, column, n and sketch.

    Columns without a finite value in a group have no row.
    """
    values = {c: finite_or_null(F.col(f"`{c}`").cast("double")) for c in cols}
    sketches = [F.struct(F.lit(c).alias("column"), F.count(x).alias("n"), F.kll_sketch_agg_double(x, accuracy).alias("sketch")) for c, x in values.items()]
    return df.groupBy(*(by or [])).agg(F.array(*sketches).alias("s")).select(*(by or []), F.inline("s")).where("n > 0")


def merge_sketches(sketches: DataFrame, by: list[str] | None = None, accuracy: int = ACCURACY) -> DataFrame:
    """Sketches of the same columns merged over everything but ``by``."""
    return sketches.groupBy(*(by or []), "column").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", accuracy).alias("sketch"))


def sketch_quantile(sketch: Column | str, share: float) -> Column:
    """The value below which about ``share`` of the sketched values lie."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(float(share)))
