import os

from fathom.plans import flares, happiness


def test_country_panel_rerun_replaces(spark, sf001, tmp_path):
    out = str(tmp_path / "panel")
    panel = happiness.load_country_panel(spark, sf001)
    happiness.write_country_panel(panel, out)
    happiness.write_country_panel(panel, out)
    back = spark.read.parquet(out)
    assert back.count() == panel.count()
    assert back.select("entity", "year").distinct().count() == back.count()


def test_flare_ingest_writes_partitions_and_quarantine(spark, odd, tmp_path):
    out = str(tmp_path / "flares")
    flares.write_flare_ingest(spark, odd, out)
    parts = {d for d in os.listdir(os.path.join(out, "samples")) if d.startswith("dataset=")}
    expected = {f"dataset={r.dataset}" for r in flares.ingest_flare_samples(spark, odd).select("dataset").distinct().collect()}
    assert parts == expected
    clean = spark.read.parquet(os.path.join(out, "samples")).count()
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    unlisted = spark.read.parquet(os.path.join(out, "unlisted")).agg({"unlisted": "sum"}).first()[0] or 0
    total = spark.read.parquet(os.path.join(odd, "flare_samples.parquet")).count()
    assert clean == flares.ingest_flare_samples(spark, odd).count()
    assert clean + quarantined <= total <= clean + quarantined + unlisted
