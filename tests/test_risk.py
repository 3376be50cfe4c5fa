import pytest

from fathom.plans import risk as R
from tests.oracle import assert_matches, duck_rows

SQL_JOBS = [
    ("risk_score_label", R.RISK_SCORE_LABEL_SQL),
    ("risk_high_share_by_category", R.RISK_HIGH_SHARE_BY_CATEGORY_SQL),
    ("risk_category_ranks", R.RISK_CATEGORY_RANKS_SQL),
    ("risk_target_rank_encode", R.RISK_TARGET_RANK_ENCODE_SQL),
    ("risk_one_hot_encode", R.RISK_ONE_HOT_ENCODE_SQL),
    ("risk_numeric_correlations", R.RISK_NUMERIC_CORRELATIONS_SQL),
    ("risk_score_confusion", R.RISK_SCORE_CONFUSION_SQL),
    ("risk_score_tss", R.RISK_SCORE_TSS_SQL),
    ("risk_score_metrics", R.RISK_SCORE_METRICS_SQL),
    ("risk_group_rates", R.RISK_GROUP_RATES_SQL),
    ("risk_equalized_odds", R.RISK_EQUALIZED_ODDS_SQL),
    ("risk_equal_opportunity_cutoffs", R.RISK_EQUAL_OPPORTUNITY_CUTOFFS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", SQL_JOBS)
def test_matches_sql(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    assert_matches(getattr(R, name)(spark, d), d, sql)


def test_null_profile_counts(spark, odd):
    rows = {r.column: r for r in R.risk_null_profile(spark, odd).collect()}
    _, tot = duck_rows(odd, "SELECT count(*), count(score_text), count(r_case_number) FROM risk_assessments")
    n, st, rc = tot[0]
    assert rows["score_text"].nulls == n - st
    assert rows["r_case_number"].nulls == n - rc and rows["r_case_number"].dropped
    assert rows["id"].nulls == 0 and not rows["id"].dropped


def test_uninformative_columns(spark, odd):
    rows = {r.column: r for r in R.risk_uninformative_columns(spark, odd).collect()}
    assert rows["type_of_assessment"].verdict == "constant"
    assert rows["id"].verdict == "identifier"
    assert rows["race"].verdict == "keep"


def test_date_parts_detects_only_date_columns(spark, sf001):
    cols = {r.column for r in R.risk_date_parts(spark, sf001).select("column").distinct().collect()}
    assert "dob" in cols and "c_jail_in" in cols
    assert "name" not in cols and "score_text" not in cols
    types = {r.column: r for r in R.risk_columns_by_type(spark, sf001).collect()}
    assert types["dob"].is_text and types["age"].data_type == "int" and types["dob"].date_part_name is False


def test_stratified_split_exact_sizes(spark, odd):
    s = R.risk_stratified_split(spark, odd)
    rows = s.collect()
    n = len(rows)
    test = [r for r in rows if r.split == "test"]
    import math

    assert len(test) == math.ceil(0.2 * n)
    for lab in (0, 1):
        n_c = sum(1 for r in rows if r.score == lab)
        t_c = sum(1 for r in test if r.score == lab)
        assert abs(t_c - len(test) * n_c / n) < 1
    again = R.risk_stratified_split(spark, odd).repartition(5)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))


def test_balance_groups_equal_sizes(spark, odd):
    b = R.risk_balance_groups(spark, odd)
    sizes = {r.race: r["count"] for r in b.groupBy("race").count().collect()}
    assert len(set(sizes.values())) == 1
    assert b.select("id").distinct().count() == b.count()


def test_load_risk_collapses_copies(spark, odd):
    t = R.load_risk_assessments(spark, odd)
    assert dict(t.dtypes)["dob"] == "date" and dict(t.dtypes)["c_jail_in"] == "timestamp_ntz"
    _, raw = duck_rows(odd, "SELECT count(*) FROM risk_assessments")
    assert t.agg({"copies": "sum"}).first()[0] == raw[0][0]
    assert t.count() < raw[0][0]


def test_fairness_audit_rates_in_range(spark, sf001):
    a = R.risk_fairness_audit(spark, sf001).collect()
    assert a and all(0 <= r.tpr <= 1 and 0 <= r.fpr <= 1 for r in a)
    assert len({round(r.accuracy, 9) for r in a}) == 1
    s = R.risk_logistic_scores(spark, sf001)
    assert s.count() == sum(r.test_rows for r in a)
    assert s.filter("probability < 0 or probability > 1").count() == 0
    rb = R.risk_rebalanced_audit(spark, sf001).collect()
    bal = [r for r in rb if r.variant == "balanced"]
    assert bal and {r.variant for r in rb} == {"all", "balanced"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("risk_null_profile", R.RISK_NULL_PROFILE_SQL),
        ("risk_uninformative_columns", R.RISK_UNINFORMATIVE_COLUMNS_SQL),
        ("risk_date_parts", R.RISK_DATE_PARTS_SQL),
    ],
)
def test_profiles_match_sql(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    assert_matches(getattr(R, name)(spark, d), d, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stratified_split_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches(R.risk_stratified_split(spark, d), d, R.RISK_STRATIFIED_SPLIT_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_balance_groups_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches(R.risk_balance_groups(spark, d), d, R.RISK_BALANCE_GROUPS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", [("load_risk_assessments", R.LOAD_RISK_ASSESSMENTS_SQL), ("risk_columns_by_type", R.RISK_COLUMNS_BY_TYPE_SQL)])
def test_load_and_types_match_sql(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    assert_matches(getattr(R, name)(spark, d), d, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_failures_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches(R.risk_parse_failures(spark, d), d, R.RISK_PARSE_FAILURES_SQL)


def test_cutoffs_of_small_groups(spark, tmp_path):
    rows = [("a", 1, 3, "Low"), ("a", 1, 7, "High"), (" a", 1, 9, "Low"), ("a", 0, 8, "High"), ("a", 0, 2, "Low"), ("b", 1, 2, "High"), ("c", 0, 10, "High")]
    spark.createDataFrame(rows, "race string, is_recid int, decile_score int, score_text string").write.parquet(f"{tmp_path}/risk_assessments.parquet")
    found = {r.group: tuple(r)[1:] for r in R.risk_equal_opportunity_cutoffs(spark, str(tmp_path)).collect()}
    assert found["a"] == pytest.approx((0.5, 1 / 3, 0.5, 7, 2 / 3, 0.5))
    assert found["b"] == (0.5, 1.0, 0.0, 2, 1.0, 0.0)
    assert found["c"] == (0.5, 0.0, 1.0, None, None, None)
