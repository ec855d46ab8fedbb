"""Studies on whole brain networks instead of single edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.operators.edges import with_pairs
from edgewise.operators.fdr import fdr_bh_distributed
from edgewise.plans.lineage import materialize
from edgewise.plans.sweep import Sweep


def network_pairs(atlas_regions: DataFrame) -> DataFrame:
    """(atlas, network_a, network_b, n_edges, pair_id) for every pair of an atlas's networks with at least one edge.

    network_a <= network_b; equal names stand for the edges within that network.  Regions without a network take no part.
    """
    sizes = atlas_regions.dropDuplicates(["atlas", "roi"]).where("network is not null").groupBy("atlas", "network").agg(F.count(F.lit(1)).alias("n"))
    a, b = (sizes.select("atlas", F.col("network").alias(f"network_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    pairs = a.join(b, "atlas").where("network_a <= network_b")
    n_edges = F.when(F.col("network_a") == F.col("network_b"), F.expr("n_a * (n_a - 1) div 2")).otherwise(F.col("n_a") * F.col("n_b"))
    order = Window.partitionBy("atlas").orderBy("network_a", "network_b")
    counted = pairs.withColumn("n_edges", n_edges).where("n_edges > 0").withColumn("pair_id", F.row_number().over(order) - 1)
    return counted.select("atlas", "network_a", "network_b", "n_edges", "pair_id")


def network_means(edges: DataFrame, atlas_regions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Subjects' plain mean over the edges of each network pair, keyed like single edges with edge_id = pair_id.

    edges: (subject, strategy, atlas, edge_id, y).  The mean skips NULL values and is NULL when all are.  Regions and network pairs
    are atlas-sized tables, so they are broadcast.
    """
    networks = atlas_regions.dropDuplicates(["atlas", "roi"]).where("network is not null")
    paired = with_pairs(edges.select("subject", "strategy", "atlas", "edge_id", "y"), atlas_regions)
    for end in ("i", "j"):
        own = networks.select("atlas", F.col("roi").cast("int").alias(end), F.col("network").alias(f"of_{end}"))
        paired = paired.join(F.broadcast(own), ["atlas", end])
    named = paired.withColumn("network_a", F.least("of_i", "of_j")).withColumn("network_b", F.greatest("of_i", "of_j"))
    numbered = named.join(F.broadcast(pairs), ["atlas", "network_a", "network_b"])
    means = numbered.groupBy("subject", "strategy", "atlas", F.col("pair_id").alias("edge_id"))
    return means.agg(F.avg("y").alias("y"), F.count("y").alias("n_values"))


def network_sweep(sweep: Sweep) -> DataFrame:
    """Every fitted study with the mean connectivity within and between networks in place of single edges.

    Returns spec_id, network_a, network_b, n_edges, betas, stand_betas, pvals and qval (over the study's network pairs).
    Cohorts, designs and tests are those of the sweep.
    """
    regions = sweep.inputs.atlas_regions
    pairs = materialize(network_pairs(regions))
    whole = sweep.related(sweep.specs)
    whole.ledger, whole.cohort_edges = sweep.ledger, network_means(sweep.cohort_edges, regions, pairs)
    tested = fdr_bh_distributed(whole.edge_stats, ["spec_id"])
    fitted = F.broadcast(whole.specs_df.select("spec_id", "atlas"))
    named = tested.join(fitted, "spec_id").join(F.broadcast(pairs.withColumnRenamed("pair_id", "edge_id")), ["atlas", "edge_id"])
    return named.select("spec_id", "network_a", "network_b", F.col("n_edges").cast("bigint").alias("n_edges"), "betas", "stand_betas", "pvals", "qval")
