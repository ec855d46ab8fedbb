"""Studies fitted at each acquisition site and combined by random-effects meta-analysis."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions.stats import normal_two_sided
from edgewise.operators.fdr import fdr_bh_distributed
from edgewise.plans.lineage import materialize
from edgewise.plans.sweep import Sweep


def _total(sites: str, value) -> Column:
    return F.aggregate(sites, F.lit(0.0), lambda total, site: total + value(site))


def combine_sites(effects: DataFrame) -> DataFrame:
    """Random-effects estimate per (spec_id, edge_id) from rows (spec_id, edge_id, betas, se), one per site.

    Sites weigh by 1 / se^2 at first; what their effects differ beyond that is taken as a variance between sites
    (DerSimonian and Laird) and added to every se^2.  A group holds one row per site of a study.
    """
    site = F.struct(F.col("betas").alias("b"), (1 / (F.col("se") * F.col("se"))).alias("w"))
    g = effects.groupBy("spec_id", "edge_id").agg(F.array_sort(F.collect_list(site)).alias("sites"))
    g = g.withColumn("w", _total("sites", lambda s: s["w"])).withColumn("ww", _total("sites", lambda s: s["w"] * s["w"]))
    g = g.withColumn("fixed", _total("sites", lambda s: s["w"] * s["b"]) / F.col("w"))
    g = g.withColumn("heterogeneity", _total("sites", lambda s: s["w"] * (s["b"] - F.col("fixed")) * (s["b"] - F.col("fixed"))))
    k = F.size("sites")
    between = F.greatest(F.lit(0.0), F.try_divide(F.col("heterogeneity") - k + 1, F.col("w") - F.col("ww") / F.col("w")))
    g = g.withColumn("tau2", F.when(k > 1, between).otherwise(F.lit(0.0)))
    g = g.withColumn("v", _total("sites", lambda s: 1 / (1 / s["w"] + F.col("tau2"))))
    betas = _total("sites", lambda s: s["b"] / (1 / s["w"] + F.col("tau2"))) / F.col("v")
    g = g.withColumn("betas", betas).withColumn("se", 1 / F.sqrt("v"))
    return g.select(
        "spec_id", "edge_id", k.cast("bigint").alias("n_sites"), "betas", "se", "heterogeneity",
        normal_two_sided(F.col("betas") / F.col("se")).alias("pvals"),
    )


def site_meta_analysis(sweep: Sweep, site_column: str = "site") -> DataFrame:
    """Every study fitted at each site alone, with the site effects combined per edge and q-values per study.

    A study of one site is the same study narrowed to that site's subjects, so all of them share one plan and the
    run files are parsed once.  A site whose study cannot be fitted drops out.  The list of sites per study comes
    to the driver, as the list of studies does.
    """
    pairs = sweep.cohort.select("spec_id", site_column).where(F.col(site_column).isNotNull()).distinct().collect()
    by_id = {s.spec_id: s for s in sweep.specs}
    sites = [replace(by_id[i], spec_id=k, subset=(site_column, site)) for k, (i, site) in enumerate(sorted(map(tuple, pairs)))]
    if not sites:
        return combine_sites(sweep.empty_results()).withColumn("qval", F.lit(None).cast("double"))
    origin = sweep.spark.createDataFrame([(k, i) for k, (i, _) in enumerate(sorted(map(tuple, pairs)))], "spec_id bigint, study bigint")
    effects = sweep.related(sites).edge_stats.where(F.col("betas").isNotNull() & F.col("se").isNotNull())
    effects = effects.join(F.broadcast(origin), "spec_id").select(F.col("study").alias("spec_id"), "edge_id", "betas", "se")
    return fdr_bh_distributed(materialize(combine_sites(effects)), ["spec_id"])
