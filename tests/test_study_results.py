"""Laws of the ring curves, fold means and the audit across several attributes."""

from __future__ import annotations

from fathom.plans import risk, shells


def test_ring_curves_start_together_and_are_quadratic(spark, sf001):
    curves: dict = {}
    for r in shells.shell_ring_curves(spark, sf001).orderBy("measure", "point").collect():
        curves.setdefault(r["measure"], []).append(r["predicted_rings"])
    assert sorted(curves) == sorted(shells.POLY_MEASURES)
    assert len({c[0] for c in curves.values()}) == 1
    for c in curves.values():
        assert len(c) == 50
        assert all(abs(c[i + 3] - 3 * c[i + 2] + 3 * c[i + 1] - c[i]) < 1e-8 for i in range(47))


def test_audit_covers_the_same_rows_for_every_attribute(spark, sf001):
    rows = risk.risk_fairness_by_attribute(spark, sf001).collect()
    totals = {a: sum(r["test_rows"] for r in rows if r["attribute"] == a) for a in risk.AUDIT_ATTRIBUTES}
    assert len(set(totals.values())) == 1 and min(totals.values()) > 0
    for a in risk.AUDIT_ATTRIBUTES:
        group = [r for r in rows if r["attribute"] == a]
        mean = sum(r["tpr"] for r in group) / len(group)
        assert all(abs(abs(r["tpr"] - mean) - r["tpr_gap"]) < 1e-12 for r in group)
