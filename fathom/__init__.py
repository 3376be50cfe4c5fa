"""fathom: Spark-native model preparation, selection and audit jobs.

The package turns the data work of small tabular and image modelling studies
into Spark jobs: profiling and cleaning tables, building and scaling features,
reproducible splits and folds, regression and classifier fitting from
distributed sufficient statistics, cross-validation, feature-set ablation,
and group-fairness audits.

Layout:
    sources    readers for the raw inputs (parquet tables, CSV, IDX image files)
    functions  column expressions shared by many jobs (hashing, labels, safe maths)
    operators  reusable DataFrame operators (profile, clean, features, split, ...)
    plans      the named jobs, each a function of (spark, data_dir) -> DataFrame
    streaming  Structured Streaming ingestion jobs
"""

__all__ = ["session"]
