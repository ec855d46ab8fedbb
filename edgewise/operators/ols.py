"""Per-edge least squares on a shared design, as one aggregation over the subject-by-edge stack.

For every study the design is solved once (operators.design); each subject then carries a weight w
(the contrast row of the pseudo-inverse applied to its design row) and basis coordinates q_k.  For an
edge with values y over the N cohort subjects: betas = sum(w*y), SSE = sum(y^2) - sum_k (sum(q_k*y))^2,
se = sqrt(SSE/df * G_cc) and t = betas/se.  All of these are sums, so Spark aggregates them partially
per task and shuffles only (study, edge) partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.stats import population_sd_or_one, student_t_two_sided

# A residual sum of squares at or below this fraction of sum(y^2) is an exact fit (rounding noise).
EXACT_FIT_TOLERANCE = 1e-12


def edge_sums(stack: DataFrame, n_basis: int, with_levels: bool = False) -> DataFrame:
    """Sufficient statistics per (spec_id, edge_id) of a stack (spec_id, edge_id, y, is_case, w, q_0..).

    With levels, the stack also has the level of an absorbed category (NULL for none), and `between` is what the level means
    explain of the sum of squares.
    """
    y = F.col("y")
    ctrl = F.col("is_case") == F.lit(0.0)
    aggs = [
        F.count(y).alias("n"),
        F.sum(y * y).alias("yy"),
        F.sum(F.col("w") * y).alias("wy"),
        F.min(y).alias("y_min"),
        F.max(y).alias("y_max"),
        F.count(F.when(ctrl, y)).alias("n_controls"),
        F.avg(F.when(ctrl, y)).alias("control_mean"),
        F.stddev_pop(F.when(ctrl, y)).alias("control_sd_raw"),
    ] + [F.sum(F.col(f"q_{k}") * y).alias(f"s_{k}") for k in range(n_basis)]
    sums = stack.groupBy("spec_id", "edge_id").agg(*aggs)
    if not with_levels:
        return sums.withColumn("between", F.lit(0.0))
    levels = stack.where("level is not null").groupBy("spec_id", "edge_id", "level").agg(F.sum(y).alias("s"), F.count(y).alias("c"))
    means = levels.groupBy("spec_id", "edge_id").agg(F.sum(F.try_divide(F.col("s") * F.col("s"), F.col("c"))).alias("explained"))
    joined = sums.join(means, ["spec_id", "edge_id"], "left")
    return joined.withColumn("between", F.coalesce("explained", F.lit(0.0))).drop("explained")


def edge_inference(sums: DataFrame, fits: DataFrame, n_basis: int) -> DataFrame:
    """betas, se, t, pvals, control_sd and stand_betas per (spec_id, edge_id).

    fits: (spec_id, n_model, df, g_cc), one row per study (small, broadcast).  Statistics are NULL when
    some cohort subject has no value (n < N); se, t and p are also NULL for an exact fit (a constant edge
    included) or df = 0.
    """
    s = sums.join(F.broadcast(fits), "spec_id")
    complete = F.col("n") == F.col("n_model")
    explained = sum((F.col(f"s_{k}") * F.col(f"s_{k}") for k in range(n_basis)), F.col("between"))
    sse = F.greatest(F.col("yy") - explained, F.lit(0.0))
    constant = F.col("y_min") == F.col("y_max")
    testable = complete & (F.col("df") > 0) & ~constant & (sse > F.lit(EXACT_FIT_TOLERANCE) * F.col("yy"))
    betas = F.when(complete, F.col("wy"))
    se = F.when(testable, F.sqrt(sse / F.col("df") * F.col("g_cc")))
    out = s.select(
        "spec_id", "edge_id", "n", "df", betas.alias("betas"), se.alias("se"), "n_controls", "control_mean",
        F.when(F.col("n_controls") > 0, population_sd_or_one(F.col("control_sd_raw"))).alias("control_sd"),
    )
    out = out.withColumn("t", F.try_divide(F.col("betas"), F.col("se")))
    out = out.withColumn("pvals", student_t_two_sided(F.col("t"), F.col("df")))
    return out.withColumn("stand_betas", F.try_divide(F.col("betas"), F.col("control_sd")))
