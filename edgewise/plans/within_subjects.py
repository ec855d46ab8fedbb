"""Comparisons of a subject's own runs: how well they agree, and how they differ between two tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions.stats import student_t_two_sided
from edgewise.operators.edges import RUN_KEYS, run_cells, upper_triangle_edges
from edgewise.operators.fdr import fdr_bh_distributed
from edgewise.operators.motion import motion_by_subject
from edgewise.plans.inputs import StudyInputs
from edgewise.plans.lineage import materialize
from edgewise.sources.matrices import run_triangles
from edgewise.sources.sidecars import parsed_sidecars

EDGE_KEYS = ["strategy", "atlas", "edge_id"]
# Sums of squares up to this share of the sum of squared values are rounding noise.
NOISE = 1e-12


def _all_edges(triangles: DataFrame, atlas_regions: DataFrame) -> DataFrame:
    """Every edge of every strategy and atlas with a valid run matrix.  There are few strategies, so their list is broadcast."""
    pairs = triangles.select("strategy", "atlas").distinct()
    return upper_triangle_edges(atlas_regions).select("atlas", "edge_id").join(F.broadcast(pairs), "atlas")


def _spread(a: str, b: str) -> Column:
    """Sum of products of two columns' deviations from their means, over rows with a value."""
    seen = F.col("value").isNotNull()
    return F.coalesce(F.covar_pop(F.when(seen, F.col(a)), F.when(seen, F.col(b))) * F.count("value"), F.lit(0.0))


def run_reliability(inputs: StudyInputs) -> DataFrame:
    """(strategy, atlas, edge_id, n_subjects, n_runs, icc): intraclass correlation of single runs, with sessions and tasks pooled.

    Values are the cells of valid run matrices of subjects that pass motion QC.  Variation between subjects is compared with
    that within them, by one-way analysis of variance with unequal numbers of runs.  icc is NULL with fewer
    than two subjects, without repeated runs or without any variation.  A subject's runs are summed up first, so only one row per
    subject and edge reaches the second aggregation.
    """
    triangles = materialize(run_triangles(inputs.matrix_files, inputs.atlas_regions))
    passed = materialize(motion_by_subject(parsed_sidecars(inputs.sidecar_files)).where("passed").select("subject", "strategy"))
    cells = run_cells(triangles.join(passed, ["subject", "strategy"], "left_semi"))
    own = cells.groupBy(*RUN_KEYS, "first", "edge_id").agg(
        F.count("value").alias("n"), F.avg("value").alias("m"), _spread("value", "value").alias("ss")
    ).where("n > 0")
    n, m = F.col("n"), F.col("m")
    sums = own.groupBy(*EDGE_KEYS).agg(
        F.count(F.lit(1)).alias("a"), F.sum(n).alias("n"), F.sum(n * n).alias("nn"), F.sum(n * m).alias("nm"), F.sum(n * m * m).alias("nmm"),
        F.sum("ss").alias("ss"),
    )

    def real(total: Column) -> Column:
        return F.when(total > NOISE * (F.col("nmm") + F.col("ss")), total).otherwise(F.lit(0.0))

    between = real(F.col("nmm") - F.col("nm") * F.col("nm") / F.col("n")) / (F.col("a") - 1)
    within = real(F.col("ss")) / (F.col("n") - F.col("a"))
    runs = (F.col("n") - F.col("nn") / F.col("n")) / (F.col("a") - 1)
    rated = sums.withColumn("usable", (F.col("a") > 1) & (F.col("n") > F.col("a")))
    icc = F.when(F.col("usable"), F.try_divide(between - within, between + (runs - 1) * within))
    joined = _all_edges(triangles, inputs.atlas_regions).join(rated.select(*EDGE_KEYS, "a", "n", icc.alias("icc")), EDGE_KEYS, "left")
    return joined.select(
        *EDGE_KEYS, F.coalesce("a", F.lit(0)).cast("bigint").alias("n_subjects"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_runs"), "icc"
    )


def paired_runs(inputs: StudyInputs, triangles: DataFrame) -> DataFrame:
    """Valid run matrices of subjects that pass motion QC, with the mean fd_mean of the sidecars that share all their name parts."""
    sidecars = materialize(parsed_sidecars(inputs.sidecar_files))
    passed = motion_by_subject(sidecars).where("passed").select("subject", "strategy")
    parts = {c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"part_{c}") for c in ("session", "task", "run")}
    keys = [*RUN_KEYS, *(f"part_{c}" for c in parts)]
    motion = sidecars.select(*RUN_KEYS, *parts.values(), "fd_mean").groupBy(*keys).agg(F.avg("fd_mean").alias("fd_mean"))
    kept = triangles.join(passed, ["subject", "strategy"], "left_semi").select("*", *parts.values())
    return kept.join(motion.where("fd_mean is not null"), keys).drop(*(f"part_{c}" for c in parts))


def task_contrast(inputs: StudyInputs, task: str = "movie", baseline: str = "rest") -> DataFrame:
    """Differences between two scan tasks within the same people, for every strategy, atlas and edge.

    The model of an edge has one term per subject, the run's fd_mean and is_task (1 for task, 0 for baseline), over runs with a
    value.  The subject terms are not built: taking each subject's own means off all columns gives the same coefficients, so
    any number of subjects leaves a model of two columns, solved in closed form from sums per edge.  Returns strategy, atlas, edge_id,
    n_runs, n_subjects (those with both tasks), df, betas (task minus baseline), pvals and qval.  betas is NULL when
    is_task cannot be told from the other terms; pvals and qval also without degrees of freedom or residual variation.
    """
    triangles = materialize(run_triangles(inputs.matrix_files, inputs.atlas_regions))
    runs = paired_runs(inputs, triangles.where(F.col("task").isin(task, baseline)))
    runs = runs.withColumn("is_task", (F.col("task") == task).cast("double"))
    cells = run_cells(runs, "fd_mean", "is_task")
    seen = F.col("value").isNotNull()
    pairs = {"yy": ("value", "value"), "ff": ("fd_mean", "fd_mean"), "tt": ("is_task", "is_task"), "yf": ("value", "fd_mean"), "yt": ("value", "is_task"), "ft": ("fd_mean", "is_task")}
    own = cells.groupBy(*RUN_KEYS, "first", "edge_id").agg(
        F.count("value").alias("n"), *[_spread(a, b).alias(name) for name, (a, b) in pairs.items()],
        F.sum(F.when(seen, F.col("value") * F.col("value"))).alias("y2"), F.sum(F.when(seen, F.col("fd_mean") * F.col("fd_mean"))).alias("f2"),
    ).where("n > 0")
    sums = own.groupBy(*EDGE_KEYS).agg(
        F.sum("n").alias("n_runs"), F.count(F.lit(1)).alias("a"), F.count_if(F.col("tt") > 0).alias("n_subjects"),
        *[F.sum(c).alias(c) for c in (*pairs, "y2", "f2")],
    )
    moves = F.col("ff") > NOISE * F.col("f2")
    sums = sums.withColumn("slope", F.when(moves, F.col("ft") / F.col("ff")).otherwise(F.lit(0.0)))
    sums = sums.withColumn("free", F.col("tt") - F.col("slope") * F.col("ft"))
    estimable = F.col("free") > 1e-10 * F.col("tt")
    sums = sums.withColumn("df", F.col("n_runs") - F.col("a") - moves.cast("int") - estimable.cast("int"))
    sums = sums.withColumn("betas", F.when(estimable, (F.col("yt") - F.col("slope") * F.col("yf")) / F.col("free")))
    by_motion = F.when(moves, F.col("yf") * F.col("yf") / F.col("ff")).otherwise(F.lit(0.0))
    sums = sums.withColumn("left", F.col("yy") - by_motion - F.col("betas") * F.col("betas") * F.col("free"))
    testable = (F.col("df") > 0) & (F.col("left") > NOISE * F.col("y2"))
    t = F.when(testable, F.col("betas") / F.sqrt(F.col("left") / F.col("df") / F.col("free")))
    tested = sums.withColumn("t", t).select(*EDGE_KEYS, "n_runs", "n_subjects", "df", "betas", student_t_two_sided(F.col("t"), F.col("df")).alias("pvals"))
    joined = _all_edges(triangles, inputs.atlas_regions).join(tested, EDGE_KEYS, "left").select(
        *EDGE_KEYS, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_runs", "n_subjects", "df")], "betas", "pvals"
    )
    return fdr_bh_distributed(materialize(joined), ["strategy", "atlas"])
