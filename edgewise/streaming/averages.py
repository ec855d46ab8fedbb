"""Run averages that stay current while matrix files arrive, without parsing earlier files again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.operators.edges import RUN_KEYS, run_cells
from edgewise.plans.lineage import materialize
from edgewise.sources.matrices import parsed_matrices, upper_triangle
from edgewise.sources.sinks import read_partitioned, table_has_rows, write_partitioned

RUN_COLUMNS = ("path", "modified_at", *RUN_KEYS, "valid", "values")
CELL_KEYS = (*RUN_KEYS, "edge_id")


def _changes(spark: SparkSession, arrived: DataFrame, runs: str, epoch: int) -> DataFrame:
    """Valid run matrices to add (sign 1) and replaced ones to take away (sign -1).

    An arrived version counts if no earlier batch brought the same or a later one of its path.  Earlier versions are read as parsed.
    """
    added = arrived.withColumn("sign", F.lit(1))
    if table_has_rows(spark, runs):
        paths = arrived.select("path", F.col("modified_at").alias("arrived_at"))
        earlier = read_partitioned(spark, runs).where(F.col("epoch") != epoch).join(paths, "path")
        latest = materialize(earlier.groupBy("path", "arrived_at").agg(F.max_by(F.struct(*RUN_COLUMNS[1:]), "modified_at").alias("v")))
        late = latest.where("v.modified_at >= arrived_at").select("path")
        replaced = latest.where("v.modified_at < arrived_at").select("path", "v.*").withColumn("sign", F.lit(-1))
        added = added.join(late, "path", "left_anti").unionByName(replaced.select(*added.columns))
    return added.where("valid")


def merge_run_batch(batch: DataFrame, epoch: int, atlas_regions: DataFrame, out_dir: str, buckets: int = 64) -> None:
    """Parse the matrix files of one batch and add their cells to the sums per subject and edge.

    The table `sums` holds, per subject, strategy, atlas and edge, the sum and number of values and the number of runs; `runs` holds
    every version's parsed matrix, by batch.  Only the hash buckets of sums that a batch touches are written anew, in one step and
    marked with the batch, so a batch that is replayed after a stop is not added twice.
    """
    spark, base = batch.sparkSession, out_dir.rstrip("/")
    runs, sums = f"{base}/runs", f"{base}/sums"
    arrived = materialize(parsed_matrices(batch, atlas_regions, values=upper_triangle()).select(*RUN_COLUMNS))
    known = table_has_rows(spark, sums)
    if not known or not read_partitioned(spark, sums).where(F.col("epoch") >= epoch).take(1):
        value, sign = F.col("value"), F.col("sign")
        cells = run_cells(_changes(spark, arrived, runs, epoch), "sign").groupBy(*CELL_KEYS).agg(
            F.coalesce(F.sum(value * sign), F.lit(0.0)).alias("total"), F.sum(F.when(value.isNotNull(), sign).otherwise(0)).alias("n_values"),
            F.sum(sign).alias("n_runs"),
        )
        bucket = F.pmod(F.xxhash64(*RUN_KEYS, F.floor(F.col("edge_id") / 1024)), F.lit(buckets)).cast("int")
        cells = materialize(cells.withColumn("bucket", bucket))
        touched = [r[0] for r in cells.select("bucket").distinct().collect()]
        if touched:
            if known:
                cells = cells.unionByName(read_partitioned(spark, sums).where(F.col("bucket").isin(touched)).select(*cells.columns))
            merged = cells.groupBy("bucket", *CELL_KEYS).agg(*[F.sum(c).alias(c) for c in ("total", "n_values", "n_runs")])
            write_partitioned(merged.withColumn("epoch", F.lit(epoch).cast("long")), sums, ["bucket"])
    write_partitioned(arrived.withColumn("epoch", F.lit(epoch).cast("long")), runs, ["epoch"])


def start_average_ingest(stream: DataFrame, atlas_regions: DataFrame, out_dir: str, buckets: int = 64):
    """Merge everything that a stream of file listings has, then stop; returns the StreamingQuery."""
    base = out_dir.rstrip("/")
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: merge_run_batch(df, epoch, atlas_regions, base, buckets))
        .option("checkpointLocation", f"{base}/stream-checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_run_averages(spark: SparkSession, out_dir: str) -> DataFrame:
    """(subject, strategy, atlas, edge_id, y, n_values) as average_runs gives them over all files that have arrived."""
    sums = read_partitioned(spark, f"{out_dir.rstrip('/')}/sums").where("n_runs > 0")
    return sums.select(*CELL_KEYS, F.when(F.col("n_values") > 0, F.col("total") / F.col("n_values")).alias("y"), "n_values")
