"""Current file versions and the run-file catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.naming import MATRIX_SUFFIX, SIDECAR_SUFFIX, run_file_entities, study_file_entities


def current_versions(files: DataFrame) -> DataFrame:
    """One row per path: the latest modified_at with its length and content, plus listing counts.

    Rows sharing (path, modified_at) are copies, so the latest version is well defined.  This is one
    shuffle by path; partial aggregation keeps only the newest row per path in each task.
    """
    agg = files.groupBy("path").agg(
        F.max_by(F.struct("length", "content"), "modified_at").alias("v"),
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set("modified_at")).cast("bigint").alias("n_versions"),
    )
    return agg.select(
        "path", "modified_at", F.col("v.length").alias("length"), F.col("v.content").alias("content"),
        "n_rows", "n_versions",
    )


def _with_entities(df: DataFrame, suffix: str, kind: str, catalogued: bool = True) -> DataFrame:
    """Files of one kind with the entities of their names: those of the run-file catalogue, or all that studies read."""
    e = run_file_entities("path") if catalogued else study_file_entities("path", suffix)
    named = e["suffix"] == F.lit(suffix) if catalogued else e["subject"] != F.lit("")
    return (
        df.where(named)
        .withColumn("kind", F.lit(kind))
        .withColumn("subject", e["subject"])
        .withColumn("session", e["session"])
        .withColumn("task", e["task"])
        .withColumn("run", e["run"].try_cast("int"))
        .withColumn("strategy", e["strategy"])
        .withColumn("atlas", e["atlas"])
    )


def _keep(df: DataFrame, strategies=None, pairs=None) -> DataFrame:
    if strategies is not None:
        df = df.where(F.col("strategy").isin(list(strategies)))
    if pairs is not None:
        conds = [(F.col("strategy") == F.lit(s)) & (F.col("atlas") == F.lit(a)) for s, a in pairs]
        df = df.where(reduce(lambda x, y: x | y, conds) if conds else F.lit(False))
    return df


def run_files(files: DataFrame, suffix: str, strategies=None, pairs=None, catalogued: bool = False) -> DataFrame:
    """Listed versions of run files of one kind, with the entities of their names; every other file is left out.

    With `catalogued`, only names with the catalogue's full list of parts count.
    """
    return _keep(_with_entities(files, suffix, "run", catalogued), strategies, pairs)


def latest_parsed(parsed: DataFrame, suffix: str, columns: list[str], catalogued: bool = False) -> DataFrame:
    """The given columns of each path's latest version, with modified_at and the entities of the name.

    Files are parsed before this shuffle, so what travels is the parsed columns and never a file's text.
    """
    latest = parsed.groupBy("path").agg(
        *(F.max_by(c, "modified_at").alias(c) for c in columns), F.max("modified_at").alias("modified_at")
    )
    return _with_entities(latest, suffix, "run", catalogued).drop("kind")


def current_run_sidecars(sidecar_files: DataFrame, strategies=None) -> DataFrame:
    """Current versions of run sidecars, with entities and content.

    The name filter (and the optional strategy filter) runs before the version shuffle, so other JSON
    files are never shuffled.
    """
    named = _keep(_with_entities(sidecar_files, SIDECAR_SUFFIX, "sidecar"), strategies)
    named = named.select("path", "modified_at", "length", "content")
    return _with_entities(current_versions(named), SIDECAR_SUFFIX, "sidecar")


def current_run_matrices(matrix_files: DataFrame, pairs=None, catalogued: bool = True) -> DataFrame:
    """Current versions of run correlation matrices, with entities and content, optionally only those
    of some (strategy, atlas) pairs (filtered before the version shuffle)."""
    named = _keep(_with_entities(matrix_files, MATRIX_SUFFIX, "matrix", catalogued), pairs=pairs)
    named = named.select("path", "modified_at", "length", "content")
    return _with_entities(current_versions(named), MATRIX_SUFFIX, "matrix", catalogued)


CATALOGUE_COLUMNS = (
    "path", "kind", "subject", "session", "task", "run", "strategy", "atlas", "modified_at", "n_versions",
)


def discover_run_files(sidecar_files: DataFrame, matrix_files: DataFrame) -> DataFrame:
    """Current run sidecars and run correlation matrices with the entities parsed from their names."""
    return (
        current_run_sidecars(sidecar_files).select(*CATALOGUE_COLUMNS)
        .unionByName(current_run_matrices(matrix_files).select(*CATALOGUE_COLUMNS))
    )
