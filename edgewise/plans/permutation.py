"""Permutation p-values corrected for all edges of a study."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.plans.lineage import materialize
from edgewise.plans.sweep import Sweep

# Relative slack when a reordered statistic is compared with the original: orders that only swap subjects with equal
# design rows give the same statistic up to rounding.
SLACK = 1e-8
# A residual sum of squares at or below this fraction of the total counts as zero.
EXACT_FIT = 1e-12


def largest_statistics(values: np.ndarray, design: np.ndarray, weight: np.ndarray, df: int, n_orders: int, seed) -> np.ndarray:
    """Largest |t| of the case effect over a block of edges, for each of n_orders random orders of the residuals.

    values: subjects x edges; design: orthonormal columns that span the model; weight: the case row of its
    pseudo-inverse.  The residuals of the model without the case effect are dealt to other subjects, and the full
    model is fitted again.  Its fitted part cancels out, so an order costs one small matrix product.  The
    orders depend only on the seed and the number of subjects and terms, never on the edges.
    """
    case = weight / np.linalg.norm(weight)
    rest = values - design @ (design.T @ values)
    total = (values**2).sum(axis=0)
    usable = ~np.isnan(total) & (np.ptp(values, axis=0) > 0) & ((rest**2).sum(axis=0) > EXACT_FIT * total)
    largest = np.zeros(n_orders)
    if df <= 0 or not usable.any():
        return largest
    residuals = (rest + np.outer(case, case @ values))[:, usable]
    total = (residuals**2).sum(axis=0)[:, None]
    columns = np.column_stack([design, case])
    n, width = columns.shape
    rng = np.random.default_rng(seed)
    batch = max(1, (1 << 21) // (n * width))
    for at in range(0, n_orders, batch):
        size = min(batch, n_orders - at)
        orders = rng.permuted(np.tile(np.arange(n), (size, 1)), axis=1)
        dealt = columns[orders].transpose(1, 0, 2).reshape(n, size * width)
        products = (residuals.T @ dealt).reshape(-1, size, width)
        left = total - (products[:, :, :-1] ** 2).sum(axis=2)
        effect = np.abs(products[:, :, -1])
        exact = left <= EXACT_FIT * total
        t = np.where(exact, np.where(effect > 0, np.inf, 0.0), effect * np.sqrt(df / np.where(exact, 1.0, left)))
        largest[at : at + size] = t.max(axis=0)
    return largest


def permutation_sweep(sweep: Sweep, n_orders: int = 5000, seed: int = 1, block_cells: int = 1 << 20) -> DataFrame:
    """(spec_id, edge_id, t, p_fwe) for every fitted study: the share of orders whose largest |t| over all of the study's
    edges reaches the edge's own |t|, the original order included.

    With 5000 orders the standard error is at most 0.007, and 0.003 at p = 0.05.  Edges are dealt out in
    blocks of at most block_cells values (at least one edge), each joined by the study's small design table.  Every block has a task of
    its own, so larger tables mean more tasks, not larger ones.  Every block uses the
    same orders, and a rerun task gives the same numbers.  Only n_orders numbers per study come to the driver.
    """
    sweep = sweep.with_every_term()
    stats = sweep.edge_stats.select("spec_id", "edge_id", "t")
    if not sweep.fits:
        return stats.withColumn("p_fwe", F.lit(None).cast("double"))
    spark, n_basis = sweep.spark, sweep.n_basis
    shape = {sid: (fit.df, fit.rank) for sid, (fit, _) in sweep.fits.items()}
    last_edge = {r["spec_id"]: r["last"] for r in stats.groupBy("spec_id").agg(F.max("edge_id").alias("last")).collect()}
    places, n_blocks = [], 0
    for sid, last in last_edge.items():
        width = max(1, block_cells // max(1, sweep.fits[sid][0].n))
        places.append((sid, width, n_blocks))
        n_blocks += last // width + 1
    places = F.broadcast(spark.createDataFrame(places, "spec_id bigint, width bigint, first_block bigint"))
    block = (F.col("first_block") + F.floor(F.col("edge_id") / F.col("width"))).cast("int").alias("block")
    values = sweep.stack.join(places, "spec_id").select(block, "subject", "edge_id", "y")
    blocks = stats.join(places, "spec_id").select("spec_id", block).distinct()
    basis = [f"q_{k}" for k in range(n_basis)]
    designs = materialize(sweep.weights.select("spec_id", "subject", "w", *basis).join(blocks, "spec_id"))

    def block_maxima(cells: pd.DataFrame, design: pd.DataFrame) -> pd.DataFrame:
        sid = int(design["spec_id"].iloc[0])
        df, rank = shape[sid]
        design = design.sort_values("subject")
        wide = cells.pivot(index="subject", columns="edge_id", values="y").reindex(design["subject"])
        largest = largest_statistics(
            wide.to_numpy(float), design[basis[:rank]].to_numpy(), design["w"].to_numpy(), df, n_orders, [seed, abs(sid)]
        )
        return pd.DataFrame({"spec_id": sid, "place": np.arange(n_orders), "largest": largest})

    by_block = [table.repartitionById(max(1, n_blocks), "block").groupBy("block") for table in (values, designs)]
    maxima = by_block[0].cogroup(by_block[1]).applyInPandas(block_maxima, "spec_id bigint, place int, largest double")
    per_study = maxima.groupBy("spec_id", "place").agg(F.max("largest").alias("largest")).toPandas()
    ranked = {int(sid): np.sort(g.to_numpy()) for sid, g in per_study.groupby("spec_id")["largest"]}

    def add_p(frames):
        for frame in frames:
            p = np.full(len(frame), np.nan)
            for sid, rows in frame.groupby("spec_id").indices.items():
                t = np.abs(frame["t"].to_numpy(float)[rows])
                reached = n_orders - np.searchsorted(ranked[int(sid)], t * (1 - SLACK), side="left")
                p[rows] = np.where(np.isnan(t), np.nan, (1 + reached) / (1 + n_orders))
            yield frame.assign(p_fwe=p)

    scored = stats.mapInPandas(add_p, "spec_id bigint, edge_id int, t double, p_fwe double")
    known = F.col("t").isNotNull() & ~F.isnan("t")
    return scored.select("spec_id", "edge_id", F.when(known, F.col("t")).alias("t"), F.when(known, F.col("p_fwe")).alias("p_fwe"))
