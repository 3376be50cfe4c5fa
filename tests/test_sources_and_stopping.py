import os

import numpy as np

from fathom.operators.stopping import early_stop_step
from fathom.plans import shells
from fathom.sources.csv import read_csv
from fathom.sources.npy import read_npy_rows
from fathom.sources.tables import read_table


def test_early_stop_worked_case(spark):
    # made-up loss curves
    losses = spark.createDataFrame([(1, 1.0), (2, 0.8), (3, 0.795), (4, 0.794)], "step long, loss double")
    assert early_stop_step(losses, [], "step", "loss", patience=2, window=1, threshold=0.01).first().stopped_at == 4
    none = spark.createDataFrame([(1, 1.0), (2, 0.5), (3, 0.2)], "step long, loss double")
    assert early_stop_step(none, [], "step", "loss", patience=2).first().stopped_at is None
    runs = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 1.0), ("b", 1, 1.0), ("b", 2, 0.5)], "run string, step long, loss double")
    got = {r.run: r.stopped_at for r in early_stop_step(runs, ["run"], "step", "loss").collect()}
    assert got == {"a": 2, "b": None}


def test_csv_round_trip(spark, odd, tmp_path):
    df = read_table(spark, odd, "abalone_shells")
    out = str(tmp_path / "shells_csv")
    df.write.option("header", True).csv(out)
    back = read_csv(spark, out, schema=", ".join(f"{n} {t}" for n, t in df.dtypes))
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_csv(spark, out)
    assert dict(inferred.dtypes)["rings"] == "int" and inferred.count() == df.count()
    assert shells.SHELL_COLUMNS[0] in inferred.columns


def test_npy_round_trip(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "flare_samples").select("sample_id", "maxmin", "historical").orderBy("sample_id").collect()
    m = np.array([r.maxmin for r in rows], dtype=float)
    h = np.array([r.historical[0] for r in rows], dtype=float)
    np.save(os.path.join(tmp_path, "maxmin.npy"), m)
    np.save(os.path.join(tmp_path, "historical.npy"), h)
    got = read_npy_rows(spark, str(tmp_path / "*.npy")).collect()
    mm = sorted((r.row_idx, r.values) for r in got if r.path.endswith("maxmin.npy"))
    hh = sorted((r.row_idx, r.values) for r in got if r.path.endswith("historical.npy"))
    assert np.allclose(np.array([v for _, v in mm], dtype=float), m, equal_nan=True)
    assert np.allclose(np.array([v[0] for _, v in hh], dtype=float), h, equal_nan=True)


def test_npy_feature_folders_round_trip(spark, sf001, tmp_path):
    from fathom.sources.npy import read_npy_feature_sets

    rows = read_table(spark, sf001, "flare_samples").orderBy("sample_id").collect()
    expected = {}
    for ds in {r.dataset for r in rows}:
        folder = tmp_path / f"data-{ds}"
        folder.mkdir()
        for cls, lab in (("pos", 1), ("neg", 0)):
            part = [r for r in rows if r.dataset == ds and r.polarity == cls]
            for block in ("main_timechange", "historical", "maxmin"):
                m = np.array([r[block] for r in part], dtype=float)
                np.save(folder / f"{cls}_features_{block}.npy", m)
                for i, v in enumerate(m):
                    expected[(ds, lab, block, i)] = v
    got = read_npy_feature_sets(spark, str(tmp_path)).collect()
    assert len(got) == len(expected)
    for r in got:
        assert np.allclose(np.array(r["values"], dtype=float), expected[(r.dataset, r.label, r.block, r.row_idx)], equal_nan=True)
