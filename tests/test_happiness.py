import pytest

from fathom.plans import happiness as H
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ols_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches(H.happiness_income_ols(spark, d), d, H.HAPPINESS_INCOME_OLS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_slope_by_year_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches(H.happiness_income_slope_by_year(spark, d), d, H.HAPPINESS_INCOME_SLOPE_BY_YEAR_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_slopes_within_entities_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches(H.happiness_within_entities(spark, d), d, H.HAPPINESS_WITHIN_ENTITIES_SQL)


def test_slopes_within_and_between_entities(spark, tmp_path):
    def slopes(name, rows):
        layout = "row_id long, entity string, year int, cantril_ladder_score double, gdp_per_capita_ppp double"
        spark.createDataFrame(rows, layout).write.parquet(f"{tmp_path}/{name}/country_indicators.parquet")
        return tuple(H.happiness_within_entities(spark, f"{tmp_path}/{name}").first())

    rows = [(1, "a", 2000, 1.0, 10.0), (2, "a", 2001, 2.0, 20.0), (3, "b", 2000, 9.0, 110.0), (4, "b", 2001, 10.0, 120.0), (5, "c", 2000, 5.0, 65.0)]
    assert slopes("plain", rows) == pytest.approx((5, 3, 0.1, 0.08))
    dirty = rows + [(0, "a", 2000, 7.0, 7.0), (9, "b", 2001, float("nan"), 1.0), (10, "b", 2001, 3.0, float("inf")), (11, "b", 2000, None, 2.0)]
    assert slopes("dirty", dirty) == pytest.approx((5, 3, 0.1, 0.08))
    assert slopes("single", [rows[0], rows[2]]) == (2, 2, None, pytest.approx(0.08))
    assert slopes("empty", []) == (0, 0, None, None)


def test_response_curve_matches_sql(spark, sf001):
    assert_matches(H.happiness_response_curve(spark, sf001), sf001, H.HAPPINESS_RESPONSE_CURVE_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_country_panel_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches(H.load_country_panel(spark, d), d, H.LOAD_COUNTRY_PANEL_SQL)


def test_gd_sweep_follows_closed_form(spark, sf001):
    rows = H.happiness_gd_sweep(spark, sf001).orderBy("setting").collect()
    assert [r.setting for r in rows] == list(range(1, 8))
    for r in rows:
        q = (1 - 2 * r.learning_rate) ** r.steps
        assert r.b0 == pytest.approx(r.start_b0 * q, rel=1e-6, abs=1e-9)
        assert r.b1 == pytest.approx(r.ols_b1 + (r.start_b1 - r.ols_b1) * q, rel=1e-6, abs=1e-9)
        assert r.ols_mse == pytest.approx(1 - r.ols_b1**2)
    assert sum(r.is_best for r in rows) == 1
    best = [r for r in rows if r.is_best][0]
    assert best.mse == min(r.mse for r in rows)
