"""Parquet tables of the studies, and the column lists the jobs rely on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Shell measurements in table order, then the target.
SHELL_MEASURES = [
    "length",
    "diameter",
    "height",
    "whole_weight",
    "shucked_weight",
    "viscera_weight",
    "shell_weight",
]
SHELL_COLUMNS = SHELL_MEASURES + ["rings"]

# The 18 region magnetic-field measures, in table order.
HARP_MEASURES = [
    "usflux",
    "meangam",
    "meangbt",
    "meangbz",
    "meangbh",
    "meanjzd",
    "totusjz",
    "meanalp",
    "meanjzh",
    "totusjh",
    "absnjzh",
    "savncpp",
    "meanpot",
    "totpot",
    "meanshr",
    "shrgt45",
    "r_value",
    "area_acr",
]

# The ten nucleus features; each is measured as a mean, a standard error and a worst value.
_BIOPSY_FEATURES = [
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
]
BIOPSY_MEASURES = [f"{f}_{s}" for s in ("mean", "se", "worst") for f in _BIOPSY_FEATURES]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<base_dir>/<name>.parquet``.

    Reading is lazy: Catalyst prunes columns and pushes filters into the scan.
    """
    return spark.read.parquet(table_path(base_dir, name))

# Declared schema of the raw risk-assessment table, in stored column order.
RISK_SCHEMA_DDL = (
    "id bigint, name string, first string, last string, compas_screening_date string, sex string, dob string, "
    "age int, age_cat string, race string, juv_fel_count int, decile_score int, juv_misd_count int, "
    "juv_other_count int, priors_count int, days_b_screening_arrest int, c_jail_in string, c_jail_out string, "
    "c_case_number string, c_offense_date string, c_arrest_date string, c_days_from_compas int, "
    "c_charge_degree string, c_charge_desc string, is_recid int, num_r_cases double, r_case_number string, "
    "r_charge_degree string, r_days_from_arrest int, r_offense_date string, r_charge_desc string, "
    "r_jail_in string, r_jail_out string, is_violent_recid int, num_vr_cases double, vr_case_number string, "
    "vr_charge_degree string, vr_offense_date string, vr_charge_desc string, v_type_of_assessment string, "
    "v_decile_score int, v_score_text string, v_screening_date string, type_of_assessment string, "
    "decile_score_1 int, score_text string, screening_date string"
)


def read_table_with_schema(spark: SparkSession, base_dir: str, name: str, ddl: str) -> DataFrame:
    """Read a table with a declared schema instead of trusting the file's."""
    return spark.read.schema(ddl).parquet(table_path(base_dir, name))
