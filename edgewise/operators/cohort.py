"""Subjects, exclusion reasons and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.naming import subject_label

# Exclusion statuses in priority order; a subject gets the first that applies.
LEDGER_STATUSES = (
    "duplicate_id", "no_sidecar", "bad_sidecar", "fd_max", "fd_mean", "no_matrix", "not_in_contrast", "included",
)


def normalize_subject_id(participants: DataFrame) -> DataFrame:
    """(participant_id, subject) for every distinct participant_id, subject as used in file names."""
    return participants.select("participant_id").distinct().select(
        "participant_id", subject_label("participant_id").alias("subject")
    )


def phenotype_subjects(phenotype: DataFrame) -> DataFrame:
    """One row per subject of the typed sheet.

    participant_id is the smallest original id, n_rows the number of distinct rows (exact repeats count
    once; '01' and 'sub-01' are one subject), and row the typed row itself when it is the only one.
    Each group holds only the few sheet rows of one subject.
    """
    cols = phenotype.columns
    g = (
        phenotype.where(F.col("participant_id").isNotNull())
        .withColumn("subject", subject_label("participant_id"))
        .groupBy("subject")
        .agg(
            F.min("participant_id").alias("participant_id"),
            F.collect_set(F.struct(*cols)).alias("rows"),
        )
    )
    return g.select(
        "subject", "participant_id",
        F.size("rows").cast("bigint").alias("n_rows"),
        F.when(F.size("rows") == 1, F.col("rows")[0]).alias("row"),
        F.array_sort(F.array_distinct(F.transform("rows", lambda r: r["participant_id"]))).alias("participant_ids"),
    )


def phenotype_id_conflicts(phenotype: DataFrame) -> DataFrame:
    """Subjects with two or more distinct sheet rows: subject, n_rows, sorted distinct original ids."""
    return phenotype_subjects(phenotype).where(F.col("n_rows") >= 2).select("subject", "n_rows", "participant_ids")


def matrix_counts(triangles: DataFrame) -> DataFrame:
    """(subject, strategy, atlas, n_matrices) over valid current run matrices."""
    return triangles.groupBy("subject", "strategy", "atlas").agg(F.count(F.lit(1)).alias("n_matrices"))


def _subjects_of_studies(subjects: DataFrame, specs: DataFrame, whole: list[int], narrowed_by: list[str]) -> DataFrame:
    """Every subject once for each study that may include it.

    A study of a subset meets only the subjects with the subset's value, by an equality join; the others meet everyone.
    narrowed_by lists the subset columns that occur.  specs is configuration-sized.
    """
    subset = ["subset_column", "subset_value"]
    ids = F.array(*[F.lit(i) for i in whole]).cast("array<bigint>")
    everyone = subjects.withColumn("spec_id", F.explode(ids)).join(F.broadcast(specs.drop(*subset)), "spec_id")
    if not narrowed_by:
        return everyone
    values = F.array(*[F.struct(F.lit(c).alias("subset_column"), F.col("row")[c].cast("string").alias("subset_value")) for c in narrowed_by])
    narrowed = subjects.select("*", F.inline(values)).join(F.broadcast(specs.where("subset_column is not null")), subset)
    return everyone.unionByName(narrowed.drop(*subset))


def exclusion_ledger(
    subjects: DataFrame, motion: DataFrame, matrices: DataFrame, specs: DataFrame, whole: list[int], narrowed_by: list[str]
) -> DataFrame:
    """(spec_id, subject) rows for every study and every phenotype subject that it may include, with the first exclusion reason.

    subjects: phenotype_subjects; motion: motion_by_subject; matrices: matrix_counts; specs: specs_frame, one short row per
    study; whole: the studies without a subset; narrowed_by: the columns that narrow the others.  A study without a subset has a row for every subject, one with a
    subset for the subjects in it.  They are joined to the per-strategy motion record and the per-strategy-and-atlas
    matrix count.  Group and subset values are compared exactly.
    """
    study = ["spec_id", "strategy", "atlas", "case_group", "control_group", "group_column", "subset_column", "subset_value"]
    s = _subjects_of_studies(subjects, specs.select(*study), whole, narrowed_by)
    s = s.join(motion.select("subject", "strategy", "n_sidecars", "reason", "mean_fd"), ["subject", "strategy"], "left")
    s = s.join(matrices, ["subject", "strategy", "atlas"], "left")
    columns = [f.name for f in subjects.schema["row"].dataType]
    values = F.create_map(*[x for c in columns for x in (F.lit(c), F.col("row")[c].cast("string"))])
    group = F.element_at(values, F.col("group_column"))
    in_contrast = F.coalesce((group == F.col("case_group")) | (group == F.col("control_group")), F.lit(False))
    status = (
        F.when(F.col("n_rows") > 1, F.lit("duplicate_id"))
        .when(F.coalesce(F.col("n_sidecars"), F.lit(0)) == 0, F.lit("no_sidecar"))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.coalesce(F.col("n_matrices"), F.lit(0)) == 0, F.lit("no_matrix"))
        .when(~in_contrast, F.lit("not_in_contrast"))
        .otherwise(F.lit("included"))
    )
    return s.select(
        "spec_id", "strategy", "atlas", "subject", "participant_id", status.alias("status"),
        F.coalesce(F.col("n_sidecars"), F.lit(0)).cast("bigint").alias("n_sidecars"),
        F.coalesce(F.col("n_matrices"), F.lit(0)).cast("bigint").alias("n_matrices"),
        "mean_fd", "row",
        F.when(in_contrast, (group == F.col("case_group")).cast("double")).alias("is_case"),
    )
