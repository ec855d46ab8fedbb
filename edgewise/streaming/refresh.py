"""Keeping sweep results current while run files arrive.

Sidecar and matrix listings arrive in one stream (a `source` column tells them apart).  Each batch is
merged into two current-version listing tables keyed by path; the studies the batch affects (a sidecar
affects the studies of its strategy, a matrix those of its strategy and atlas) are recomputed as one
sweep over the current tables, and their rows replace the previous ones in a results table keyed by
(spec_id, edge_id).  A per-study state table records status, reason and the latest file time included.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.naming import MATRIX_SUFFIX, SIDECAR_SUFFIX, study_file_entities
from edgewise.plans.inputs import StudyInputs
from edgewise.plans.specs import StudySpec
from edgewise.plans.study import SWEEP_COLUMNS
from edgewise.plans.sweep import Sweep
from edgewise.sources.files import current_versions
from edgewise.sources.sinks import read_partitioned, table_has_rows, write_partitioned
from edgewise.streaming.tables import upsert_latest

REFRESH_SCHEMA = "source string, path string, modified_at timestamp, length bigint, content string"
LISTING = ("path", "modified_at", "length", "content")


def _study_files(files: DataFrame, suffix: str) -> DataFrame:
    """Files of one kind that studies read, with strategy and atlas."""
    e = study_file_entities("path", suffix)
    return files.where(e["subject"] != F.lit("")).withColumn("strategy", e["strategy"]).withColumn("atlas", e["atlas"])


def affected_specs(batch: DataFrame, specs: list[StudySpec]) -> list[StudySpec]:
    """Studies whose inputs a batch of run files touches."""
    keys = _study_files(batch.where("source = 'sidecar_files'"), SIDECAR_SUFFIX).withColumn("atlas", F.lit(None).cast("string")).unionByName(
        _study_files(batch.where("source = 'matrix_files'"), MATRIX_SUFFIX)
    ).select("source", "strategy", "atlas").distinct().collect()
    side = {r["strategy"] for r in keys if r["source"] == "sidecar_files"}
    mats = {(r["strategy"], r["atlas"]) for r in keys if r["source"] == "matrix_files"}
    return [s for s in specs if s.strategy in side or (s.strategy, s.atlas) in mats]


def _listing(spark: SparkSession, table: str) -> DataFrame:
    """Current listing rows; none as long as no file of the kind has arrived."""
    if not table_has_rows(spark, table):
        return spark.createDataFrame([], REFRESH_SCHEMA).select(*LISTING)
    return read_partitioned(spark, table).select(*LISTING)


def merge_refresh_batch(
    batch: DataFrame, epoch: int, base_inputs: StudyInputs, specs: list[StudySpec], out_dir: str, buckets: int = 16
) -> None:
    spark = batch.sparkSession
    base = out_dir.rstrip("/")
    for source in ("sidecar_files", "matrix_files"):
        part = batch.where(F.col("source") == source).select(*LISTING)
        upsert_latest(current_versions(part).select(*LISTING), f"{base}/{source}", buckets=buckets)
    todo = affected_specs(batch, specs)
    if not todo:
        return
    inputs = StudyInputs(
        participants=base_inputs.participants,
        atlas_regions=base_inputs.atlas_regions,
        **{name: _listing(spark, f"{base}/{name}") for name in ("sidecar_files", "matrix_files")},
    )
    sweep = Sweep(inputs, todo)
    if sweep.fits:
        write_partitioned(sweep.results.select(*SWEEP_COLUMNS), f"{base}/results", ["spec_id"])
    latest = latest_file_times(inputs, todo)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = [
        (s.spec_id, "failed" if sweep.failure_reason(s.spec_id) else "ok", sweep.failure_reason(s.spec_id),
         latest.get(s.spec_id), int(epoch), now)
        for s in todo
    ]
    state = spark.createDataFrame(
        rows, "spec_id bigint, status string, reason string, latest_file_time timestamp, epoch bigint, refreshed_at timestamp"
    )
    write_partitioned(state, f"{base}/state", ["spec_id"])


def latest_file_times(inputs: StudyInputs, specs: list[StudySpec]) -> dict[int, datetime]:
    """Per study, the newest modified_at among the current run files it reads."""
    side = _study_files(inputs.sidecar_files, SIDECAR_SUFFIX).groupBy("strategy").agg(F.max("modified_at").alias("t")).collect()
    mats = _study_files(inputs.matrix_files, MATRIX_SUFFIX).groupBy("strategy", "atlas").agg(F.max("modified_at").alias("t")).collect()
    st = {r["strategy"]: r["t"] for r in side}
    mt = {(r["strategy"], r["atlas"]): r["t"] for r in mats}
    out = {}
    for s in specs:
        times = [t for t in (st.get(s.strategy), mt.get((s.strategy, s.atlas))) if t is not None]
        if times:
            out[s.spec_id] = max(times)
    return out


def start_refresh(stream: DataFrame, inputs: StudyInputs, specs: list[StudySpec], out_dir: str, buckets: int = 16):
    base = out_dir.rstrip("/")
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: merge_refresh_batch(df, epoch, inputs, specs, base, buckets))
        .option("checkpointLocation", f"{base}/stream-checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_refreshed_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Result rows of every study whose latest refresh succeeded."""
    base = out_dir.rstrip("/")
    cols = ["spec_id", "edge_id", "betas", "stand_betas", "pvals", "qval"]
    if not table_has_rows(spark, f"{base}/results"):
        return Sweep.empty_results_for(spark).select(*cols)
    ok = read_partitioned(spark, f"{base}/state").where(F.col("status") == "ok").select(
        F.col("spec_id").cast("bigint").alias("spec_id")
    )
    res = read_partitioned(spark, f"{base}/results").withColumn("spec_id", F.col("spec_id").cast("bigint"))
    return res.join(F.broadcast(ok), "spec_id", "left_semi").select(*cols)
