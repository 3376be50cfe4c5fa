"""Early-stopping rule over a table of losses per step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def early_stop_step(
    losses: DataFrame,
    run_cols: list[str],
    step_col: str,
    loss_col: str,
    patience: int = 1,
    window: int = 1,
    threshold: float = 0.01,
) -> DataFrame:
    """First step ending ``patience`` consecutive stalls, per run (null when training never stalls).

    Step t stalls when loss[t] >= loss[t - window] - threshold. The loss table
    has one row per (run, step), so the window runs over steps, not data rows.
    """
    w = Window.partitionBy(*run_cols).orderBy(step_col)
    prev = F.lag(loss_col, window).over(w)
    stalled = F.when(prev.isNotNull() & (F.col(loss_col) >= prev - F.lit(threshold)), 1).otherwise(0)
    flagged = losses.withColumn("__stall", stalled)
    run = F.sum("__stall").over(w.rowsBetween(1 - patience, 0))
    hits = flagged.withColumn("__run", run).withColumn("__full", F.count(F.lit(1)).over(w.rowsBetween(1 - patience, 0)))
    stops = hits.filter((F.col("__run") == patience) & (F.col("__full") == patience))
    first = stops.groupBy(*run_cols).agg(F.min(step_col).alias("stopped_at"))
    runs = losses.select(*run_cols).distinct() if run_cols else losses.limit(1).select()
    if not run_cols:
        return losses.agg(F.lit(1).alias("__k")).join(first.withColumn("__k", F.lit(1)), "__k", "left").select("stopped_at")
    return runs.join(first, run_cols, "left")
