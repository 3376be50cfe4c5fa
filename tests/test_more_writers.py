"""Writers of fitted models and reports: what they store equals what the jobs return, also after a rerun."""

import pytest
from pyspark.sql import functions as F
from fathom.plans import  risk, shells


def test_shell_results(spark, sf001, tmp_path):
    shells.write_shell_cv_results(spark, sf001, str(tmp_path))
    shells.write_shell_cv_results(spark, sf001, str(tmp_path))
    scores = spark.read.parquet(f"{tmp_path}/fold_scores")
    assert scores.count() == 35 and scores.where("is_best").select("setting").distinct().count() == 1
    terms = {r.term: r.coefficient for r in spark.read.parquet(f"{tmp_path}/coefficients").collect()}
    assert terms == pytest.approx({r.term: r.coefficient for r in shells.shell_cv_coefficients(spark, sf001).collect()})


def test_risk_model(spark, sf001, tmp_path):
    risk.save_risk_model(spark, sf001, str(tmp_path / "risk"))
    assert len(list((tmp_path / "risk").iterdir())) >= 3


def test_risk_classifier_is_better_than_guessing(spark, data_root):
    scores = risk.risk_logistic_scores(spark, f"{data_root}/sf0.1")
    audit = risk.risk_fairness_audit(spark, f"{data_root}/sf0.1").first()
    high = scores.agg(F.avg((F.col("probability") > 0.5).cast("double"))).first()[0]
    assert audit.accuracy > 0.8 and 0 < high < 0.5
