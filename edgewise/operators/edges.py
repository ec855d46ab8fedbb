"""Region pairs, run averaging and the subject-by-edge stack."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.stats import edge_id, edge_regions
from edgewise.sources.atlas import atlas_rows, atlas_sizes


def upper_triangle_edges(atlas_regions: DataFrame) -> DataFrame:
    """(atlas, edge_id, i, j) for every pair i < j, numbered from 0 in order of i then j.

    Generated from each atlas's size by two nested sequences; nothing is joined to itself.
    """
    sizes = atlas_sizes(atlas_regions).where("n_regions >= 2")
    last = F.greatest(F.col("n_regions") - 2, F.lit(0))
    pairs = sizes.select("atlas", "n_regions", F.explode(F.sequence(F.lit(0), last)).alias("i"))
    pairs = pairs.select("atlas", "n_regions", "i", F.explode(F.sequence(F.col("i") + 1, F.greatest(F.col("n_regions") - 1, F.col("i") + 1))).alias("j"))
    r, i, j = F.col("n_regions"), F.col("i"), F.col("j")
    return pairs.select("atlas", edge_id(i, j, r).alias("edge_id"), i.cast("int").alias("i"), j.cast("int").alias("j"))


def with_labels(df: DataFrame, atlas_regions: DataFrame) -> DataFrame:
    """Add label_i and label_j, exactly as written, to rows with atlas, i and j.  The labels, one row per region, are broadcast."""
    labels = atlas_rows(atlas_regions)
    for end in ("i", "j"):
        df = df.join(F.broadcast(labels.select("atlas", F.col("roi").alias(end), F.col("label").alias(f"label_{end}"))), ["atlas", end])
    return df


def label_edges(atlas_regions: DataFrame) -> DataFrame:
    """(atlas, edge_id, i, j, label_i, label_j) with labels exactly as written."""
    return with_labels(upper_triangle_edges(atlas_regions), atlas_regions).select("atlas", "edge_id", "i", "j", "label_i", "label_j")


RUN_KEYS = ["subject", "strategy", "atlas"]
#: Cells of packed run matrices that one task unpacks and aggregates, about.  A cell's sums take up to some hundred bytes.
CELLS_PER_TASK = 1 << 20


def run_cells(triangles: DataFrame, *columns: str, block_cells: int = 1024) -> DataFrame:
    """(subject, strategy, atlas, first, edge_id, value) and the given columns for every cell of the packed run matrices.

    Packed triangles are cut into blocks of block_cells cells, and the blocks are shuffled by subject, strategy, atlas and block.
    Cells are unpacked only after that, so single values never travel, and a subject with very many runs
    spreads by block.  A later aggregation by these keys and `first` needs no other shuffle.  The cells are counted first, and
    the number of tasks grows with them: left to itself, Spark sizes tasks by the packed blocks, which take far less memory.
    """
    cells = triangles.agg(F.sum(F.size("values"))).first()[0] or 0
    tasks = max(triangles.sparkSession.sparkContext.defaultParallelism, math.ceil(cells / CELLS_PER_TASK))
    starts = F.sequence(F.lit(0), F.greatest(F.size("values") - 1, F.lit(0)), F.lit(block_cells))
    blocks = F.transform(starts, lambda at: F.struct(at.alias("first"), F.slice("values", at + 1, F.lit(block_cells)).alias("part")))
    dealt = triangles.select(*RUN_KEYS, *columns, F.inline(blocks)).repartition(tasks, *RUN_KEYS, "first")
    cells = dealt.select(*RUN_KEYS, *columns, "first", F.posexplode("part").alias("k", "cell"))
    return cells.select(*RUN_KEYS, *columns, "first", (F.col("first") + F.col("k")).alias("edge_id"), F.col("cell").cast("double").alias("value"))


def average_runs(triangles: DataFrame, block_cells: int = 1024) -> DataFrame:
    """(subject, strategy, atlas, edge_id, y, n_values): cell-wise mean over a subject's valid run matrices.

    Sessions and tasks are pooled, each file counts once, values are averaged as written and NULL cells
    are skipped (y is NULL when every run misses the cell).
    """
    means = run_cells(triangles, block_cells=block_cells).groupBy(*RUN_KEYS, "first", "edge_id").agg(
        F.avg("value").alias("y"), F.count("value").alias("n_values")
    )
    return means.select(*RUN_KEYS, "edge_id", "y", "n_values")


def with_pairs(df: DataFrame, atlas_regions: DataFrame, labels: bool = False) -> DataFrame:
    """Add i and j (and labels) to rows keyed by (atlas, edge_id).

    The pair is computed from the edge's number, so only one row per atlas (and one per region for labels) is broadcast.
    """
    sized = df.join(F.broadcast(atlas_sizes(atlas_regions)), "atlas")
    i, j = edge_regions(F.col("edge_id"), F.col("n_regions"))
    paired = sized.withColumn("i", i).withColumn("j", j).drop("n_regions")
    return with_labels(paired, atlas_regions) if labels else paired
