"""How strongly subjects outside a study show its case-control pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.plans.sweep import Sweep


def signature_scores(sweep: Sweep) -> DataFrame:
    """(spec_id, subject, diagnosis, n_edges, score) for every usable subject in neither group of a fitted study.

    The score is the correlation, over edges, of the subject's values less the control mean with the study's
    betas.  It is null with fewer than 3 edges or when either side is constant.  Nobody who helped to estimate the
    betas is scored.
    """
    keys = ["subject", "strategy", "atlas"]
    outside = sweep.ledger.where(
        (F.col("status") == "not_in_contrast") & F.col("spec_id").isin([s.spec_id for s in sweep.fitted_specs])
    ).select("spec_id", *keys, F.col("row.diagnosis").alias("diagnosis"))
    pattern = sweep.edge_stats.where(F.col("betas").isNotNull()).select("spec_id", "edge_id", "betas", "control_mean")
    if sweep.fits and sweep.small_enough(pattern.count(), 40):
        pattern = F.broadcast(pattern)
    values = sweep.edges_of(("not_in_contrast",)).where(F.col("y").isNotNull()).select(*keys, "edge_id", "y")
    pairs = values.join(outside.drop("diagnosis"), keys).join(pattern, ["spec_id", "edge_id"])
    pairs = pairs.select("spec_id", "subject", "betas", (F.col("y") - F.col("control_mean")).alias("profile"))
    scores = pairs.groupBy("spec_id", "subject").agg(
        F.count(F.lit(1)).alias("n"), F.corr("profile", "betas").alias("r"),
        ((F.min("profile") < F.max("profile")) & (F.min("betas") < F.max("betas"))).alias("varied"),
    )
    score = F.when((F.col("n") >= 3) & F.col("varied"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r")))
    return outside.join(scores, ["spec_id", "subject"], "left").select(
        "spec_id", "subject", "diagnosis", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_edges"), score.alias("score")
    )
