"""Ready-to-run jobs: each takes a SparkSession and the folder holding the study tables
(`<folder>/<table>.parquet`) and returns a DataFrame.

Per-study jobs analyse DEFAULT_STUDY (strategy Base, atlas grid24, SCZ against CTRL, no extra
covariates); sweep jobs analyse every row of analysis_specs.  Jobs that write files or tables put them
in a fresh folder under the session's checkpoint folder (spark.checkpoint.dir), which a cluster shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.operators import cohort as cohort_ops
from edgewise.operators import edges as edge_ops
from edgewise.operators import motion as motion_ops
from edgewise.operators.fdr import fdr_bh_bucketed
from edgewise.operators.matrices import result_matrices, summarize_results, symmetrize
from edgewise.plans import motion_benchmark, nested, networks, permutation, power, reports, signatures, site_meta, within_subjects
from edgewise.plans.inputs import read_inputs
from edgewise.plans.lineage import materialize, work_folder
from edgewise.plans.specs import StudySpec, load_specs
from edgewise.plans.study import EDGE_COLUMNS, read_results, run_study, run_sweep, upsert_study_results
from edgewise.plans.sweep import StudyError, Sweep
from edgewise.sources import atlas as atlas_src
from edgewise.sources import files as file_src
from edgewise.sources import matrices as matrix_src
from edgewise.sources import phenotype as pheno_src
from edgewise.sources import sidecars as sidecar_src
from edgewise.sources.sinks import (
    MATRIX_SUFFIXES, read_edge_table, read_matrix_file, read_partitioned, study_stem, write_edge_table, write_matrices,
)

DEFAULT_STUDY = StudySpec(strategy="Base", atlas="grid24", case_group="SCZ", control_group="CTRL")
DEFAULT_ATLAS = "grid24"
# Women against men among the controls, adjusted for age and motion.
GROUP_COLUMN_STUDY = StudySpec(
    strategy="Base", atlas="grid24", group_column="gender", case_group="F", control_group="M", base_categorical=(),
    subset=("diagnosis", "CTRL"),
)
FORMULA_COVARIATES = ("power(age, 2)", "age * mean_fd")


def _study(spark: SparkSession, folder: str, spec: StudySpec = DEFAULT_STUDY) -> Sweep:
    return Sweep(read_inputs(spark, folder), [spec])


def _sweep(spark: SparkSession, folder: str) -> Sweep:
    inputs = read_inputs(spark, folder)
    return Sweep(inputs, load_specs(inputs.analysis_specs))


def _fitted(sw: Sweep, spec_id: int = 0) -> DataFrame:
    sw.require_fitted(spec_id)
    return sw.results.where(F.col("spec_id") == spec_id)


# ---------------------------------------------------------------- scans and file catalogue
def scan_phenotype(spark: SparkSession, folder: str) -> DataFrame:
    return pheno_src.scan_phenotype(read_inputs(spark, folder).participants)


def scan_atlas(spark: SparkSession, folder: str) -> DataFrame:
    return atlas_src.scan_atlas(read_inputs(spark, folder).atlas_regions, DEFAULT_ATLAS)


def current_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions of every listed path, kept in a table keyed by path that each listing batch is
    merged into (a newer modified_at replaces the row)."""
    from edgewise.streaming.tables import upsert_latest

    inputs = read_inputs(spark, folder)
    table = work_folder(spark, "file-versions")
    for source, files in (("sidecar_files", inputs.sidecar_files), ("matrix_files", inputs.matrix_files)):
        batch = file_src.current_versions(files).withColumn("source", F.lit(source))
        upsert_latest(batch, table, key="path", order="modified_at", buckets=16)
    return read_partitioned(spark, table).select(
        "path", "source", "modified_at", "length", "content", "n_rows", "n_versions"
    )


def discover_run_files(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_inputs(spark, folder)
    return file_src.discover_run_files(inputs.sidecar_files, inputs.matrix_files)


def scan_qc_sidecars(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed sidecars; sidecars that are not ok are also written to a quarantine table."""
    parsed = materialize(sidecar_src.scan_qc_sidecars(read_inputs(spark, folder).sidecar_files))
    parsed.where(F.col("status") != "ok").select("path", F.col("status").alias("reason")).write.parquet(
        work_folder(spark, "sidecar-quarantine")
    )
    return parsed


def validate_matrix_files(spark: SparkSession, folder: str) -> DataFrame:
    """Matrix validation; invalid files are also written to a quarantine table with their reason."""
    inputs = read_inputs(spark, folder)
    checked = materialize(matrix_src.validate_matrix_files(inputs.matrix_files, inputs.atlas_regions))
    checked.where(~F.col("valid")).select("path", "reason").write.parquet(work_folder(spark, "matrix-quarantine"))
    return checked


def scan_matrices(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_inputs(spark, folder)
    return matrix_src.scan_matrices(inputs.matrix_files, inputs.atlas_regions)


def phenotype_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_ops.phenotype_id_conflicts(pheno_src.scan_phenotype(read_inputs(spark, folder).participants))


def normalize_subject_id(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_ops.normalize_subject_id(read_inputs(spark, folder).participants)


# ---------------------------------------------------------------- motion, edges, cohort
def motion_qc_filter(spark: SparkSession, folder: str) -> DataFrame:
    return motion_ops.motion_qc_filter(sidecar_src.parsed_sidecars(read_inputs(spark, folder).sidecar_files))


def subject_mean_fd(spark: SparkSession, folder: str) -> DataFrame:
    return motion_ops.subject_mean_fd(sidecar_src.parsed_sidecars(read_inputs(spark, folder).sidecar_files))


def upper_triangle_edges(spark: SparkSession, folder: str) -> DataFrame:
    return edge_ops.upper_triangle_edges(read_inputs(spark, folder).atlas_regions)


def label_edges(spark: SparkSession, folder: str) -> DataFrame:
    return edge_ops.label_edges(read_inputs(spark, folder).atlas_regions)


def average_runs(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_inputs(spark, folder)
    avg = reports.all_run_averages(inputs)
    return edge_ops.with_pairs(avg, inputs.atlas_regions).select(
        "subject", "strategy", "atlas", "i", "j", "y", "n_values"
    )


def exclusion_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).ledger.select(
        "subject", "participant_id", "status", "n_sidecars", "n_matrices", "mean_fd"
    )


def subjects_with_inputs(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder)
    kept = sw.ledger.where(F.col("status").isin("included", "not_in_contrast"))
    if not kept.take(1):
        raise StudyError("no phenotype subject has sidecars, passes motion QC and has a valid matrix")
    return kept.select("subject", "participant_id", "n_sidecars", "n_matrices")


def attach_mean_fd(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder)
    if "mean_fd" in sw.phenotype.columns:
        raise StudyError("phenotype already has a column named mean_fd")
    kept = sw.ledger.where(F.col("status").isin("included", "not_in_contrast"))
    if not kept.take(1):
        raise StudyError("no phenotype subject has sidecars, passes motion QC and has a valid matrix")
    return kept.select(
        "subject", "participant_id",
        *[F.col(f"row.{c}").alias(c) for c in ("diagnosis", "gender", "age", "site", "iq", "handedness")],
        "mean_fd",
    )


def prepare_connectomes(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder)
    prepared = sw.ledger.where(F.col("status").isin("included", "not_in_contrast")).select(
        "subject", "strategy", "atlas", "mean_fd"
    )
    edges = sw.edges_of(("included", "not_in_contrast")).join(prepared, ["subject", "strategy", "atlas"])
    return edge_ops.with_pairs(edges, sw.inputs.atlas_regions).select("subject", "i", "j", "y", "mean_fd")


def select_groups(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder)
    cases, controls = sw.group_counts[0]
    if cases == 0 and controls == 0:
        raise StudyError("neither the case nor the control group has a subject")
    sw.warn_absent_groups()
    return sw.cohort.select("subject", "diagnosis", (F.col("is_case") == 1.0).alias("is_case"))


def treatment_contrast(spark: SparkSession, folder: str) -> DataFrame:
    spec = DEFAULT_STUDY
    if spec.case_group == spec.control_group:
        raise StudyError("case and control codes are equal")
    return _study(spark, folder, spec).cohort.select("subject", "is_case")


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder).with_every_term()
    if 0 not in sw.terms:
        raise StudyError(sw.static_failures.get(0, "no design"))
    return sw.design_long.select("subject", "term", "value")


def design_rank(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder).with_every_term()
    if 0 not in sw.solutions:
        raise StudyError(sw.static_failures.get(0, "no design"))
    fit, own = sw.solutions[0]
    row = (fit.n, len(own), fit.rank, fit.df, bool(fit.estimable))
    return spark.createDataFrame([row], "n_subjects bigint, n_terms bigint, rank bigint, df bigint, estimable boolean")


def missing_covariate_check(spark: SparkSession, folder: str) -> DataFrame:
    return _sweep(spark, folder).missing_covariates


def align_edges_to_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return _study(spark, folder).cohort_stack.select("subject", "edge_id", "y", "is_case", "age", "mean_fd", "gender")


def connectivity_stack(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cohort subject with its E edge values in edge order (bounded by the atlas size)."""
    s = _study(spark, folder).cohort_stack
    g = s.groupBy("subject", "participant_id", "diagnosis", "mean_fd").agg(
        F.array_sort(F.collect_list(F.struct("edge_id", "y"))).alias("cells")
    )
    return g.select("subject", "participant_id", "diagnosis", "mean_fd", F.transform("cells", lambda c: c["y"]).alias("edges"))


def void_edges(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder)
    nulls = sw.cohort_stack.where(F.col("y").isNull()).groupBy("atlas", "edge_id").agg(
        F.count_distinct("subject").alias("n_missing"),
        F.array_sort(F.collect_set("subject")).alias("missing_subjects"),
    )
    return edge_ops.with_pairs(nulls, sw.inputs.atlas_regions).select("edge_id", "i", "j", "n_missing", "missing_subjects")


def control_std(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder)
    sd = sw.control_std.withColumn("atlas", F.lit(DEFAULT_STUDY.atlas))
    return edge_ops.with_pairs(sd, sw.inputs.atlas_regions).select("edge_id", "i", "j", "n_controls", "control_sd")


def scale_by_controls(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder)
    s = sw.cohort_stack.join(sw.control_std, ["spec_id", "edge_id"])
    s = s.withColumn("y_scaled", F.try_divide(F.col("y"), F.col("control_sd")))
    return edge_ops.with_pairs(s, sw.inputs.atlas_regions).select("subject", "i", "j", "y_scaled")


# ---------------------------------------------------------------- the fit
def edge_ols(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted(_study(spark, folder)).select("edge_id", "i", "j", "n", "df", "betas", "se", "t")


def edge_pvalues(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted(_study(spark, folder)).select("edge_id", "t", "df", "pvals")


def standardized_betas(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted(_study(spark, folder)).select("edge_id", "betas", "control_sd", "stand_betas")


def edge_ols_betas_only(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted(_study(spark, folder)).select("edge_id", "betas")


def case_control_glm(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted(_study(spark, folder)).select("edge_id", "i", "j", "betas", "stand_betas", "pvals")


def fdr_bh(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted(_study(spark, folder)).select("edge_id", "pvals", "qval")


def symmetrize_betas(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder)
    r = _fitted(sw).select("spec_id", "atlas", "i", "j", F.col("betas").alias("value"))
    return symmetrize(r, sw.inputs.atlas_regions, ["spec_id"]).select("i", "j", "value")


def summarize_study_results(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder)
    return summarize_results(_fitted(sw), sw.inputs.atlas_regions, ["spec_id"]).select(
        "metric", "i", "j", "label_i", "label_j", "value"
    )


def study_result_matrices(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder)
    long = summarize_results(_fitted(sw), sw.inputs.atlas_regions, ["spec_id"])
    return result_matrices(long, ["spec_id"]).select("metric", "i", "label", "values")


def edge_effect_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Cohen's d of every edge of the default study, beside the covariate-adjusted betas."""
    return reports.edge_effect_sizes(_study(spark, folder), 0)


def cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_summary(_study(spark, folder), 0)


def formula_covariates(spark: SparkSession, folder: str) -> DataFrame:
    """A study whose numeric covariates are Spark SQL expressions: age squared and age x motion."""
    spec = StudySpec(strategy=DEFAULT_STUDY.strategy, atlas=DEFAULT_STUDY.atlas, numerical_covariates=FORMULA_COVARIATES)
    return _fitted(_study(spark, folder, spec)).select(*EDGE_COLUMNS)


def group_column_study(spark: SparkSession, folder: str) -> DataFrame:
    """A study whose groups come from another phenotype column: women against men among the controls."""
    return _fitted(_study(spark, folder, GROUP_COLUMN_STUDY)).select("edge_id", "i", "j", "betas", "stand_betas", "pvals", "qval")


# ---------------------------------------------------------------- whole studies, files and sweeps
def association_study(spark: SparkSession, folder: str) -> DataFrame:
    return run_study(read_inputs(spark, folder), DEFAULT_STUDY, work_folder(spark, "study"))


def write_study_edge_table(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder)
    results = _fitted(sw)
    out = work_folder(spark, "edge-table")
    s = DEFAULT_STUDY
    path = write_edge_table(results, out, study_stem(s.case_group, s.control_group, s.strategy, s.atlas, "cwas"))
    return read_edge_table(spark, path)


def write_study_matrices(spark: SparkSession, folder: str) -> DataFrame:
    sw = _study(spark, folder)
    long = summarize_results(_fitted(sw), sw.inputs.atlas_regions, ["spec_id"])
    out = work_folder(spark, "matrices")
    s = DEFAULT_STUDY
    stem = study_stem(s.case_group, s.control_group, s.strategy, s.atlas, "cwas")
    paths = write_matrices(result_matrices(long, ["spec_id"]), atlas_src.scan_atlas(sw.inputs.atlas_regions, s.atlas), out, stem)
    frames = [read_matrix_file(spark, p, m) for p, m in zip(paths, MATRIX_SUFFIXES)]
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df


def strategy_sweep(spark: SparkSession, folder: str) -> DataFrame:
    inputs = read_inputs(spark, folder)
    return run_sweep(inputs, load_specs(inputs.analysis_specs), work_folder(spark, "sweep"))


def upsert_results(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every study's results into a keyed results table twice; the second pass replaces the first."""
    inputs = read_inputs(spark, folder)
    specs = load_specs(inputs.analysis_specs)
    table = work_folder(spark, "results-table")
    cols = ["spec_id", "edge_id", "i", "j", "betas", "stand_betas", "pvals", "qval"]
    for _ in range(2):
        sw = Sweep(inputs, specs)
        if sw.fits:
            upsert_study_results(sw.results.select(*cols), table)
    return read_results(spark, table, cols)


def significant_edges(spark: SparkSession, folder: str) -> DataFrame:
    return reports.significant_edges(_sweep(spark, folder))


def strategy_significance_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.strategy_significance_summary(_sweep(spark, folder))


def sweep_exclusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sweep_exclusion_counts(_sweep(spark, folder))


def strategy_cohort_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.strategy_cohort_overlap(_sweep(spark, folder))


def validate_analysis_specs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.validate_analysis_specs(_sweep(spark, folder))


def edge_consistency_across_strategies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.edge_consistency_across_strategies(_sweep(spark, folder))


def strategy_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return reports.strategy_agreement(_sweep(spark, folder))


def region_significance_degree(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_significance_degree(_sweep(spark, folder))


def fdr_bh_sweep_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    r = _sweep(spark, folder).edge_stats.select("spec_id", "edge_id", "pvals")
    return fdr_bh_bucketed(r, ["spec_id"]).select("spec_id", "edge_id", "pvals", "qval")


def diagnosis_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Every diagnosis code other than the control code against the controls (Base, grid24)."""
    inputs = read_inputs(spark, folder)
    control = DEFAULT_STUDY.control_group
    codes = sorted(
        r["diagnosis"] for r in pheno_src.scan_phenotype(inputs.participants).select("diagnosis").distinct().collect()
        if r["diagnosis"] is not None and r["diagnosis"] != control
    )
    if not codes:
        return Sweep.empty_results_for(spark).select(
            F.lit(None).cast("string").alias("diagnosis"), "edge_id", "betas", "stand_betas", "pvals", "qval"
        )
    specs = [
        StudySpec(spec_id=k, strategy=DEFAULT_STUDY.strategy, atlas=DEFAULT_STUDY.atlas, case_group=c, control_group=control)
        for k, c in enumerate(codes)
    ]
    sw = Sweep(inputs, specs)
    by_id = spark.createDataFrame([(s.spec_id, s.case_group) for s in specs], "spec_id bigint, diagnosis string")
    return sw.results.join(F.broadcast(by_id), "spec_id").select("diagnosis", "edge_id", "betas", "stand_betas", "pvals", "qval")


# ---------------------------------------------------------------- QC reports
def subject_missing_edges(spark: SparkSession, folder: str) -> DataFrame:
    return reports.subject_missing_edges(read_inputs(spark, folder))


def region_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.region_coverage(read_inputs(spark, folder))


def run_pairing_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.run_pairing_audit(read_inputs(spark, folder))


def quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarantined_files(read_inputs(spark, folder))


def motion_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.motion_summary(read_inputs(spark, folder))


def study_power_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest standardised effect that each study of the sweep could detect."""
    return power.study_power_summary(_sweep(spark, folder))


def site_meta_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Every study fitted per acquisition site, with the site effects combined per edge."""
    return site_meta.site_meta_analysis(_sweep(spark, folder))


def permutation_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Permutation p-values of every study, corrected for testing all of its edges."""
    return permutation.permutation_sweep(_sweep(spark, folder))


def signature_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly subjects outside each study show its case-control pattern."""
    return signatures.signature_scores(_sweep(spark, folder))


def motion_connectivity_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Head motion left in connectivity, per denoising strategy and atlas."""
    return motion_benchmark.motion_connectivity_benchmark(read_inputs(spark, folder))


def interaction_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Per study, moderator and edge: whether the case-control difference depends on the moderator."""
    return nested.interaction_sweep(_sweep(spark, folder))


def network_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Every study on the mean connectivity within and between brain networks."""
    return networks.network_sweep(_sweep(spark, folder))


def run_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How well a subject's runs agree, per strategy, atlas and edge."""
    return within_subjects.run_reliability(read_inputs(spark, folder))


def task_contrast_study(spark: SparkSession, folder: str) -> DataFrame:
    """Edges that differ between the tasks movie and rest in the same people."""
    return within_subjects.task_contrast(read_inputs(spark, folder))


def phenotype_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Association of every phenotype column with every edge, over all usable subjects."""
    return nested.phenotype_scan(read_inputs(spark, folder))
