import os

import duckdb
import pytest
from fathom.sources.tables import read_table
from fathom.streaming import harp_dedup, idx_ingest
from fathom.streaming import region_features as SRF
from tests.oracle import assert_matches


def _write_chunks(data_dir, table, order_col, src, n_chunks):
    """Cut a table into files in arrival order; returns their paths in order."""
    path = os.path.join(data_dir, f"{table}.parquet")
    con = duckdb.connect()
    total = con.execute(f"SELECT count(*) FROM read_parquet('{path}')").fetchall()[0][0]
    size = -(-total // n_chunks)
    files = []
    for i in range(n_chunks):
        out = os.path.join(src, f"part-{i:03d}.parquet")
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{path}') ORDER BY {order_col}, 1 LIMIT {size} OFFSET {i * size}) TO '{out}' (FORMAT parquet)"
        )
        files.append(out)
    return files


def _feed(files, src_live, upto):
    for f in files[:upto]:
        dst = os.path.join(src_live, os.path.basename(f))
        if not os.path.exists(dst):
            os.link(f, dst)


def test_harp_dedup_resumes_without_loss_or_repeats(spark, odd, tmp_path):
    staged, live, out = tmp_path / "staged", tmp_path / "live", tmp_path / "out"
    staged.mkdir()
    live.mkdir()
    files = _write_chunks(odd, "harp_readings", "ingested_at", str(staged), 4)
    for upto in (1, 3, 4):
        _feed(files, str(live), upto)
        harp_dedup.start_harp_dedup(spark, str(live), str(out), max_files_per_trigger=1)
    got = harp_dedup.clean_readings(spark, str(out))
    raw = read_table(spark, odd, "harp_readings")
    assert got.count() == raw.select("reading_id").distinct().count()
    assert got.select("reading_id").distinct().count() == got.count()
    expected = harp_dedup.clean_batch(raw)
    assert got.select(*expected.columns).exceptAll(expected).count() == 0


@pytest.mark.parametrize(
    "job,sql",
    [
        (harp_dedup.stream_harp_readings_dedup, harp_dedup.STREAM_HARP_READINGS_DEDUP_SQL),
        (idx_ingest.stream_idx_file_ingest, idx_ingest.STREAM_IDX_FILE_INGEST_SQL),
        (SRF.stream_region_flare_features, SRF.STREAM_REGION_FLARE_FEATURES_SQL),
    ],
)
def test_stream_results_match_sql(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)
