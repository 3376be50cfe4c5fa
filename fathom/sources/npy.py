"""NumPy ``.npy`` matrices stored as files, read as feature rows.

Files are listed and read by the ``binaryFile`` source, one task per file
group, and parsed in Arrow batches with ``np.load(allow_pickle=False)``
(object arrays are refused rather than unpickled).
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fathom.session import ship_package


def read_npy_rows(spark: SparkSession, path_glob: str) -> DataFrame:
    """One row per matrix row: (path, row_idx, values). A vector gives one value per row."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")

    def parse(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                arr = np.load(io.BytesIO(content), allow_pickle=False)
                arr = arr.reshape(-1, 1) if arr.ndim == 1 else arr.reshape(arr.shape[0], -1)
                out.append(pd.DataFrame({"path": path, "row_idx": np.arange(arr.shape[0], dtype="int64"),
                                         "values": [r.astype(float).tolist() for r in arr]}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return files.mapInPandas(parse, "path string, row_idx long, values array<double>")


# File names of per-class feature matrices: <class>_features_<block>.npy, e.g. pos_features_maxmin.npy.
FEATURE_FILE_PATTERN = r"(pos|neg)_features_([a-z_]+)\.npy$"


def read_npy_feature_sets(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows from per-dataset folders of per-class ``.npy`` matrices.

    ``root/<dataset folder>/<class>_features_<block>.npy`` becomes rows of
    (dataset, label, block, row_idx, values), label 1 for 'pos' and 0 for
    'neg'; the dataset is the folder name without a leading 'data-'. Rows of
    the same dataset, label and row_idx across blocks describe one sample.
    """
    from pyspark.sql import functions as F

    rows = read_npy_rows(spark, f"{root.rstrip('/')}/*/*_features_*.npy")
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    folder = F.regexp_extract("path", r"([^/]+)/[^/]+$", 1)
    return rows.select(
        F.regexp_replace(folder, r"^data-", "").alias("dataset"),
        F.when(F.regexp_extract(name, FEATURE_FILE_PATTERN, 1) == "pos", 1).otherwise(0).alias("label"),
        F.regexp_extract(name, FEATURE_FILE_PATTERN, 2).alias("block"),
        "row_idx",
        "values",
    )
