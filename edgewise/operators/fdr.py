"""Benjamini-Hochberg false discovery rate, exact and bucketed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fdr_bh(df: DataFrame, family: list[str], p_col: str = "pvals", q_col: str = "qval") -> DataFrame:
    """Add q = min over p' >= p of min(1, p' m / rank(p')) within each family; NULL p stays NULL.

    m counts the non-null p of the family and rank(p) the p' <= p, so tied p share one q.  Two range
    windows over the same family partitioning: one shuffle by family.  A family is one study's edges,
    bounded by the atlas size; fdr_bh_bucketed serves families too large for one task.
    """
    p = F.col(p_col)
    fam = Window.partitionBy(*family)
    asc = fam.orderBy(p.asc_nulls_first()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    desc = fam.orderBy(p.desc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    m = F.count(p).over(fam)
    rank = F.count(p).over(asc)
    raw = F.when(p.isNotNull(), p * m / rank)
    out = df.withColumn("_bh_raw", raw)
    q = F.least(F.min("_bh_raw").over(desc), F.lit(1.0))
    return out.withColumn(q_col, F.when(p.isNotNull(), q)).drop("_bh_raw")


def fdr_bh_bucketed(
    df: DataFrame, family: list[str], p_col: str = "pvals", q_col: str = "qval", rel_error: float = 1e-4
) -> DataFrame:
    """Benjamini-Hochberg q-values within relative error rel_error, without sorting a family in one task.

    p-values are bucketed on a log scale of ratio 1 + rel_error.  Per (family, bucket) only the count and
    the largest p are kept; cumulative counts and the suffix minimum of p_max * m / cum run over that
    bucket table, which has at most min(E, log-range / rel_error) rows per family.  Within a bucket the
    exact q lies in [q~ / (1 + rel_error), q~], the value is constant inside a bucket (ties share it) and
    non-decreasing across buckets.  p = 0 gets a bucket of its own.  m is exact.
    """
    p = F.col(p_col)
    step = math.log1p(rel_error)
    bucket = F.when(p <= F.lit(0.0), F.lit(-(2**62))).otherwise(F.ceil(F.log(p) / F.lit(step)).cast("long"))
    keyed = df.withColumn("_bucket", F.when(p.isNotNull(), bucket))
    buckets = (
        keyed.where(p.isNotNull())
        .groupBy(*family, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(p).alias("_pmax"))
    )
    fam = Window.partitionBy(*family)
    cum_w = fam.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    suf_w = fam.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumn("_m", F.sum("_n").over(fam)).withColumn("_cum", F.sum("_n").over(cum_w))
    buckets = buckets.withColumn("_raw", F.col("_pmax") * F.col("_m") / F.col("_cum"))
    buckets = buckets.withColumn("_q", F.least(F.min("_raw").over(suf_w), F.lit(1.0)))
    out = keyed.join(buckets.select(*family, "_bucket", "_q"), [*family, "_bucket"], "left")
    return out.withColumn(q_col, F.when(p.isNotNull(), F.col("_q"))).drop("_bucket", "_q")


def fdr_bh_distributed(
    df: DataFrame, family: list[str], p_col: str = "pvals", q_col: str = "qval", bucket_ratio: float = 1e-3
) -> DataFrame:
    """Exact Benjamini-Hochberg q-values without sorting a whole family in one task.

    p-values fall into log-scale buckets of ratio 1 + bucket_ratio, so equal p share a bucket and every
    p of a lower bucket is smaller.  A p's rank is its rank within its bucket plus the count of all
    lower buckets; the suffix minimum of p m / rank is taken within the bucket and combined with the
    minimum over all higher buckets.  Only the per-bucket table (at most one row per occupied bucket)
    is ordered per family; rows are ordered per (family, bucket).
    """
    p = F.col(p_col)
    step = math.log1p(bucket_ratio)
    bucket = F.when(p <= F.lit(0.0), F.lit(-(2**62))).otherwise(F.ceil(F.log(p) / F.lit(step)).cast("long"))
    keyed = df.withColumn("_b", F.when(p.isNotNull(), bucket))
    rows = keyed.where(p.isNotNull())
    inb = Window.partitionBy(*family, "_b")
    asc = inb.orderBy(p.asc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_lrank", F.count(F.lit(1)).over(asc))
    counts = rows.groupBy(*family, "_b").agg(F.count(F.lit(1)).alias("_n"))
    fam = Window.partitionBy(*family)
    below = fam.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_m", F.sum("_n").over(fam)).withColumn(
        "_offset", F.coalesce(F.sum("_n").over(below), F.lit(0))
    )
    rows = rows.join(counts.select(*family, "_b", "_m", "_offset"), [*family, "_b"])
    rows = rows.withColumn("_raw", p * F.col("_m") / (F.col("_offset") + F.col("_lrank")))
    desc = inb.orderBy(p.desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local", F.min("_raw").over(desc))
    mins = rows.groupBy(*family, "_b").agg(F.min("_raw").alias("_bmin"))
    above = fam.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    mins = mins.withColumn("_later", F.min("_bmin").over(above))
    rows = rows.join(mins.select(*family, "_b", "_later"), [*family, "_b"])
    q = F.least(F.coalesce(F.least("_local", "_later"), F.col("_local")), F.lit(1.0))
    scored = rows.select(*[F.col(c) for c in df.columns], q.alias(q_col))
    missing = keyed.where(p.isNull()).select(*[F.col(c) for c in df.columns], F.lit(None).cast("double").alias(q_col))
    return scored.unionByName(missing)
