"""The raw tables a study reads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = ("participants", "atlas_regions", "sidecar_files", "matrix_files", "analysis_specs")


@dataclass(frozen=True)
class StudyInputs:
    """Raw study tables.

    participants: the phenotype sheet as text, one column per sheet column.
    atlas_regions: (atlas, roi, code, label, network), one row per atlas line.
    sidecar_files, matrix_files: file listings (path, modified_at, length, content) of the derivatives tree.
    analysis_specs: the requested studies (optional).
    """

    participants: DataFrame
    atlas_regions: DataFrame
    sidecar_files: DataFrame
    matrix_files: DataFrame
    analysis_specs: DataFrame | None = None


def read_inputs(spark: SparkSession, folder: str) -> StudyInputs:
    """Read `<folder>/<table>.parquet` for every study table."""
    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

    return StudyInputs(
        participants=read("participants"),
        atlas_regions=read("atlas_regions"),
        sidecar_files=read("sidecar_files"),
        matrix_files=read("matrix_files"),
        analysis_specs=read("analysis_specs"),
    )
