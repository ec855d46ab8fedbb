"""Head-motion quality control per subject and strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FD_MAX_LIMIT = 3.0
FD_MEAN_LIMIT = 0.5


def motion_by_subject(
    sidecars: DataFrame, fd_max_limit: float = FD_MAX_LIMIT, fd_mean_limit: float = FD_MEAN_LIMIT
) -> DataFrame:
    """Per (subject, strategy) over its current run sidecars, all atlases, sessions and tasks pooled.

    Limits are strict and apply to every run: one run over a limit excludes the subject even when its
    average passes.  reason is the first of 'bad_sidecar', 'fd_max', 'fd_mean' that applies.  mean_fd is
    the plain mean of FDMean over the sidecars, NULL when any sidecar is bad.  All aggregates are
    partial-aggregation friendly, so a subject with very many runs does not load one task.
    """
    g = sidecars.groupBy("subject", "strategy").agg(
        F.count(F.lit(1)).alias("n_sidecars"),
        F.coalesce(F.bool_or(F.col("status") != F.lit("ok")), F.lit(False)).alias("any_bad"),
        F.coalesce(F.bool_or(F.col("fd_max") > F.lit(fd_max_limit)), F.lit(False)).alias("any_fd_max"),
        F.coalesce(F.bool_or(F.col("fd_mean") > F.lit(fd_mean_limit)), F.lit(False)).alias("any_fd_mean"),
        F.avg("fd_mean").alias("fd_mean_avg"),
    )
    reason = (
        F.when(F.col("any_bad"), F.lit("bad_sidecar"))
        .when(F.col("any_fd_max"), F.lit("fd_max"))
        .when(F.col("any_fd_mean"), F.lit("fd_mean"))
    )
    return g.select(
        "subject", "strategy", "n_sidecars", reason.alias("reason"),
        F.when(~F.col("any_bad"), F.col("fd_mean_avg")).alias("mean_fd"),
    ).withColumn("passed", F.col("reason").isNull())


def motion_qc_filter(
    sidecars: DataFrame, fd_max_limit: float = FD_MAX_LIMIT, fd_mean_limit: float = FD_MEAN_LIMIT
) -> DataFrame:
    """(subject, strategy, n_sidecars, passed, reason) for every subject and strategy with a run sidecar."""
    return motion_by_subject(sidecars, fd_max_limit, fd_mean_limit).select(
        "subject", "strategy", "n_sidecars", "passed", "reason"
    )


def subject_mean_fd(
    sidecars: DataFrame, fd_max_limit: float = FD_MAX_LIMIT, fd_mean_limit: float = FD_MEAN_LIMIT
) -> DataFrame:
    """(subject, strategy, mean_fd) for subjects passing motion QC: the unweighted mean of FDMean."""
    return motion_by_subject(sidecars, fd_max_limit, fd_mean_limit).where("passed").select(
        "subject", "strategy", "mean_fd"
    )
