"""Fits that must learn, singular designs, and stream tables that cannot be read."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from fathom.operators import cnn
from fathom.operators.regression import collect_moments, ols_from_moments, standardized_system
from fathom.streaming.common import read_batches, write_batch
from pyspark.sql import functions as F


@pytest.mark.parametrize("second", ["0.3", "a * 2"])
def test_singular_design_has_no_fit(spark, second):
    df = spark.range(1000).selectExpr("cast(id as double) * 0.7 as a", "id % 7 as y").selectExpr("a", f"cast({second} as double) as b", "cast(y as double) y")
    moments = collect_moments(df, {c: F.col(c) for c in ("a", "b", "y")})
    assert ols_from_moments(moments, ["a", "b"], "y") is None
    if second == "0.3":
        assert standardized_system(moments, ["a", "b"], "y")[0][2, 2] == 0


def test_network_trains_on_every_row_in_several_tasks(spark):
    pixels = np.random.default_rng(5).integers(0, 256, (60, 784), dtype=np.uint8)
    rows = [(x.tobytes(), k % 3 == 0, k % 10, f"{k * 4 % 256:02x}{k:030x}") for k, x in enumerate(pixels)]
    start = cnn.init_params(1)
    w, velocity, loss = cnn.train_round(spark.createDataFrame(rows, "raw binary, flipped boolean, label int, order string"), 60, start, 0.01, 0.9, 16, task_rows=30)

    images = ((pixels - pixels.min(axis=1, keepdims=True)) / np.ptp(pixels, axis=1)[:, None]).reshape(-1, 1, 28, 28)
    images[::3] = images[::3, :, :, ::-1]
    ends, losses, steps = [], 0.0, []
    for part in (range(32), range(32, 60)):
        end, total = cnn.local_epoch(start, images[part], np.array(part) % 10, 0.01, 0.9, 16, v := {})
        ends.append(end * len(part))
        steps.append(cnn.pack(v) * len(part))
        losses += total
    assert loss == pytest.approx(losses / 60, rel=1e-5)
    assert np.allclose(w, sum(ends) / 60, atol=1e-5) and np.allclose(velocity, sum(steps) / 60, atol=1e-4)


def test_stream_tables_are_read_whole_or_not_at_all(spark, tmp_path):
    path = f"file:{tmp_path}/log"
    assert read_batches(spark, path, "id long").count() == 0
    write_batch(spark.range(5), path, 0)
    assert read_batches(spark, path, "id long").count() == 5
    next((tmp_path / "log" / "batch_id=0").glob("part-*")).write_bytes(b"not a table")
    with pytest.raises(Exception):
        read_batches(spark, path, "id long").count()


def test_scoring_many_images_takes_little_memory():
    images = np.random.default_rng(3).random((1500, 1, 28, 28), dtype=np.float32)
    weights = cnn.unpack(cnn.init_params(1).astype(np.float32))
    tracemalloc.start()
    scores = cnn.class_scores(weights, images)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(scores, cnn.forward(weights, images), atol=1e-5)
    assert peak < 50_000_000
