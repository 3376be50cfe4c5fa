from pyspark.sql import functions as F

from fathom.operators import  split


def test_union_and_append(spark):
    neg = spark.createDataFrame([(1,), (2,)], "id long")
    pos = spark.createDataFrame([(3,)], "id long")
    u = split.union_labelled(neg, pos)
    assert sorted((r.id, r.label) for r in u.collect()) == [(1, 0), (2, 0), (3, 1)]
    target, pool = split.append_rows(neg, spark.createDataFrame([(5,), (6,)], "id long"), spark.createDataFrame([(6,)], "id long"), ["id"])
    assert sorted(r.id for r in target.collect()) == [1, 2, 6] and [r.id for r in pool.collect()] == [5]


def test_positional_rank_many_buckets(spark):
    from fathom.functions.hashing import hash_bucket, portable_hash
    from fathom.operators.ranking import positional_rank

    df = spark.range(2000).select(F.col("id"), (F.col("id") % 3).alias("g")).withColumn("h", portable_hash(9, F.col("id")))
    ranked = positional_rank(df, ["g"], ["h", "id"], hash_bucket(F.col("h"), 64), rank_col="pos", size_col="n").collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append(r)
    for rows in by_group.values():
        rows.sort(key=lambda r: (r.h, r.id))
        assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
        assert all(r.n == len(rows) for r in rows)


def test_exact_quantiles_with_wide_brackets(spark):
    import numpy as np

    from fathom.operators import profile

    rng = np.random.default_rng(4)
    # made-up values: a heavy repeated value and a long tail
    vals = np.concatenate([rng.normal(0, 1, 3000), np.full(1500, 2.5), rng.exponential(5, 500)])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = profile.exact_quantiles(df, ["x"], [0.1, 0.25, 0.5, 0.75, 0.999], accuracy=200)
    for q, v in got["x"].items():
        assert v == np.quantile(vals, q)
    # made-up values: the quartile lies between two heavily repeated ones
    steps = spark.createDataFrame([(1.0,)] * 25 + [(2.0,)] * 75 + [(None,)], "x double")
    assert profile.exact_quantiles(steps, ["x"], [0.25, 0.5])["x"] == {0.25: 1.75, 0.5: 2.0}


def test_many_bucket_ranks_are_exact(spark, monkeypatch):
    import numpy as np

    from fathom.functions.hashing import portable_hash
    from fathom.operators import ranking

    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 50)
    rng = np.random.default_rng(2)
    # made-up rows: skewed order values with ties broken by key, three groups of unequal size
    rows = [(int(i), int(i % 7 == 0) + int(i % 3 == 0), float(np.floor(rng.exponential(20)))) for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, g long, pos double")
    got = ranking.order_rank(df, ["g"], "pos", ["id"], rank_col="r", size_col="n").collect()
    for g in {r.g for r in got}:
        sub = sorted((r for r in got if r.g == g), key=lambda r: (r.pos, r.id))
        assert [r.r for r in sub] == list(range(1, len(sub) + 1)) and all(r.n == len(sub) for r in sub)
    hashed = df.withColumn("h", portable_hash(1, F.col("id")))
    got = ranking.hash_rank(hashed, ["g"], "h", ["id"], rank_col="r").collect()
    for g in {r.g for r in got}:
        sub = sorted((r for r in got if r.g == g), key=lambda r: (r.h, r.id))
        assert [r.r for r in sub] == list(range(1, len(sub) + 1))


def test_ordered_rows_are_numbered_in_small_ranges(spark, monkeypatch):
    from fathom.operators import ranking

    monkeypatch.setattr(ranking, "positional_rank", lambda df, groups, order, bucket, *names: df.groupBy(bucket.alias("range")).count())
    sizes = [r["count"] for r in ranking.order_rank(spark.range(200_000), [], "id", ["id"]).collect()]
    assert sum(sizes) == 200_000 and max(sizes) <= 100_000
