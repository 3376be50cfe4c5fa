"""The index of binary codes against plain comparisons."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.llm.neighbours import CODE_BITS, MultiIndex, search_nearest


@pytest.mark.parametrize("radius", [0, 3, 10, 21, 30, CODE_BITS])
def test_index_finds_every_code_within_a_radius(radius):
    random = np.random.default_rng(radius)
    codes = random.integers(0, 1 << 16, size=(3000, 4), dtype=np.uint16)
    codes[1000:2000] = codes[:1000] ^ (np.uint16(1) << random.integers(0, 16, size=(1000, 4), dtype=np.uint16))
    index = MultiIndex(codes)
    for code in codes[::300]:
        assert index.within(code, radius).tolist() == np.flatnonzero(np.bitwise_count(codes ^ code).sum(axis=1) <= radius).tolist()


def test_lonely_queries_are_compared_with_all_rows(spark):
    random = np.random.default_rng(3)
    vectors = np.vstack([random.normal(size=(300, 16)) * 0.01 + 1, -np.ones((1, 16))])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = search_nearest(rows, F.col("vec_id") % 100 == 0, k=5).orderBy("query_id", "rank").collect()
    assert [r.query_id for r in found] == [q for q in (0, 100, 200, 300) for _ in range(5)]
    gaps = np.linalg.norm(vectors - vectors[300], axis=1)[:300]
    assert [r.vec_id for r in found[-5:]] == np.argsort(gaps, kind="stable")[:5].tolist()
