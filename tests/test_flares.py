import math

import pytest

from fathom.plans import flares as FL
from fathom.plans import harp as HP
from tests.oracle import assert_matches, duck_rows

SQL_JOBS = [
    (FL.unordered_flare_samples, FL.UNORDERED_FLARE_SAMPLES_SQL),
    (FL.flare_class_balance, FL.FLARE_CLASS_BALANCE_SQL),
    (FL.flare_class_weights, FL.FLARE_CLASS_WEIGHTS_SQL),
    (FL.combine_flare_feature_sets, FL.COMBINE_FLARE_FEATURE_SETS_SQL),
    (FL.flare_ordered_split, FL.FLARE_ORDERED_SPLIT_SQL),
    (FL.flare_stratified_folds, FL.FLARE_STRATIFIED_FOLDS_SQL),
    (FL.ingest_flare_samples, FL.INGEST_FLARE_SAMPLES_SQL),
    (HP.harp_reading_quality_profile, HP.HARP_READING_QUALITY_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches(job(spark, d), d, sql)


def test_minmax_scale_laws(spark, odd):
    rows = FL.flare_minmax_scale(spark, odd).collect()
    assert rows
    for r in rows:
        for a in ("main_timechange", "historical", "maxmin"):
            assert all(0.0 <= v <= 1.0 for v in r[a])
    by_ds = {}
    for r in rows:
        by_ds.setdefault(r.dataset, []).append(r.maxmin)
    for arrs in by_ds.values():
        for i in range(18):
            col = [a[i] for a in arrs]
            assert min(col) == 0.0
            assert max(col) in (0.0, 1.0)


def test_combine_subset_names(spark, sf001):
    df = FL.combine_flare_feature_sets(spark, sf001, subset=["FS-III", "FS-I"])
    r = df.first()
    assert r.subset == "FS-I, FS-III" and len(r.features) == 19


def test_quantiles_approx_rank_error(spark, sf001):
    rows = HP.harp_measure_quantiles_approx(spark, sf001).collect()
    assert rows
    for r in rows[:10]:
        _, vals = duck_rows(
            sf001,
            f"SELECT v FROM (SELECT DISTINCT ON (reading_id) {r.measure} AS v FROM harp_readings WHERE harp_id = {r.harp_id}) "
            "WHERE isfinite(v) ORDER BY v",
        )
        v = [x[0] for x in vals]
        assert len(v) == r.n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - math.ceil(q * r.n)) for k in ranks) <= 0.01 * r.n + 1
        assert r.p50 <= r.p90


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_minmax_scale_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches(FL.flare_minmax_scale(spark, d), d, FL.FLARE_MINMAX_SCALE_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(FL.flare_quarantine, FL.FLARE_QUARANTINE_SQL), (FL.unlisted_counts, FL.FLARE_UNLISTED_COUNTS_SQL)])
def test_quarantine_reports_match_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_matches(job(spark, d), d, sql)
