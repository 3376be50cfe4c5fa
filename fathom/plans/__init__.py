"""The named jobs. Each job is a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
"""
