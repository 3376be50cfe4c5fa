import math
import struct

import numpy as np
import pytest

from fathom.operators.nearest import nearest_bytes
from tests.oracle import duck_rows


def _brute_force_decode(d):
    """Decode the IDX rows in plain Python, as an independent check."""
    _, files = duck_rows(d, "SELECT file_id, split, kind, batch_no, content FROM idx_files")
    uniq = {}
    for fid, split, kind, b, content in sorted(files):
        uniq.setdefault((split, kind, b), {}).setdefault(bytes(content), fid)

    def valid(kind, c):
        if kind == "images":
            if len(c) < 16:
                return None
            m, n, r, k = struct.unpack(">IIII", c[:16])
            return n if m == 2051 and r == 28 and k == 28 and len(c) == 16 + 784 * n else None
        if len(c) < 8:
            return None
        m, n = struct.unpack(">II", c[:8])
        return n if m == 2049 and len(c) == 8 + n and all(x <= 9 for x in c[8:]) else None

    out = {}
    for split, b in {(s, b) for s, _, b in uniq}:
        im, lb = uniq.get((split, "images", b), {}), uniq.get((split, "labels", b), {})
        if len(im) != 1 or len(lb) != 1:
            continue
        ic, lc = next(iter(im)), next(iter(lb))
        n1, n2 = valid("images", ic), valid("labels", lc)
        if n1 is None or n2 is None or n1 != n2:
            continue
        for i in range(n1):
            out[(split, b, i)] = (lc[8 + i], list(ic[16 + 784 * i : 16 + 784 * (i + 1)]))
    return out


def test_nearest_rows_over_many_blocks(spark):
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 4, (40, 5), dtype=np.uint8), rng.integers(0, 4, (300, 5), dtype=np.uint8)
    tables = [spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in enumerate(m)], "id long, raw binary") for m in (a, b)]
    found = {r.id: (r.near.id, r.distance) for r in nearest_bytes(*tables, ["id"], block_rows=16).collect()}
    every = ((a[:, None].astype(int) - b[None]) ** 2).sum(axis=2)
    assert found == {i: (int(row.argmin()), int(row.min())) for i, row in enumerate(every)}
    assert nearest_bytes(tables[0], tables[1].limit(0), ["id"]).count() == 0
