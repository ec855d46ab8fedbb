"""Atlas label lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def atlas_rows(atlas_regions: DataFrame) -> DataFrame:
    """(atlas, roi, label), one row per atlas line; repeated listings of a line count once."""
    return atlas_regions.select("atlas", F.col("roi").cast("int").alias("roi"), "label").dropDuplicates(["atlas", "roi"])


def scan_atlas(atlas_regions: DataFrame, atlas: str) -> DataFrame:
    """One atlas's regions: roi (0-based line position) and label exactly as written."""
    return atlas_rows(atlas_regions).where(F.col("atlas") == F.lit(atlas)).select("roi", "label")


def atlas_sizes(atlas_regions: DataFrame) -> DataFrame:
    """(atlas, n_regions): R of every atlas.  The atlas table has a fixed, small size."""
    return atlas_rows(atlas_regions).groupBy("atlas").agg(F.count(F.lit(1)).cast("int").alias("n_regions"))
