"""Quantile sketches: small rank error, and new deliveries without a rescan."""

import numpy as np
from pyspark.sql import functions as F

from fathom.operators.sketches import column_sketches, merge_sketches, sketch_quantile
from fathom.plans.harp import harp_monthly_quartiles, update_measure_sketches
from fathom.sources.tables import HARP_MEASURES, read_table


def test_merged_sketches_have_a_small_rank_error(spark):
    df = spark.range(200_000).select((F.col("id") % 7).alias("part"), F.pow(F.rand(3), 4).alias("x"), F.lit(None).cast("double").alias("none"))
    merged = merge_sketches(column_sketches(df, ["x", "none"], ["part"]))
    row = merged.select("column", "n", *[sketch_quantile("sketch", q).alias(f"q{k}") for k, q in enumerate((0.01, 0.5, 0.99))]).collect()
    assert [(r["column"], r.n) for r in row] == [("x", 200_000)]
    values = np.sort([r.x for r in df.select("x").collect()])
    for k, q in enumerate((0.01, 0.5, 0.99)):
        assert abs(np.searchsorted(values, row[0][f"q{k}"]) / len(values) - q) < 0.005


def test_new_deliveries_update_the_quartiles(spark, odd, tmp_path):
    readings = read_table(spark, odd, "harp_readings").dropDuplicates(["reading_id"])
    store = str(tmp_path / "sketches")
    for batch in (0, 1, 1, 2):
        merged = update_measure_sketches(spark, readings.where(F.col("reading_id") % 3 == batch), store, f"day{batch}")
    whole = column_sketches(readings, HARP_MEASURES)
    assert {(r["column"], r.n) for r in merged.collect()} == {(r["column"], r.n) for r in whole.collect()}


def test_quartiles_by_month(spark, odd):
    rows = harp_monthly_quartiles(spark, odd).collect()
    total = {r.measure: r.n for r in rows if r.month is None}
    assert set(total) == set(HARP_MEASURES)
    for m in HARP_MEASURES:
        assert total[m] == sum(r.n for r in rows if r.month is not None and r.measure == m)
    assert all(r.q1 <= r.median <= r.q3 for r in rows)
