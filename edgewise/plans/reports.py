"""Reports over studies and sweeps: file QC audits, coverage, cohort and significance summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.edges import average_runs, with_pairs
from edgewise.operators.motion import motion_by_subject
from edgewise.plans.inputs import StudyInputs
from edgewise.plans.lineage import materialize
from edgewise.plans.sweep import Sweep
from edgewise.sources.atlas import atlas_rows, atlas_sizes
from edgewise.sources.files import current_run_matrices
from edgewise.sources.matrices import parsed_matrices, run_triangles
from edgewise.sources.phenotype import scan_phenotype
from edgewise.sources.sidecars import parsed_sidecars
from edgewise.operators.cohort import phenotype_subjects

FAMILY = ["atlas", "case_group", "control_group", "categorical_covariates", "numerical_covariates"]
RUN_KEYS = ["subject", "strategy", "atlas", "session", "task", "run"]


def all_run_averages(inputs: StudyInputs) -> DataFrame:
    """average_runs over every subject with a valid matrix, for every strategy and atlas."""
    return average_runs(materialize(run_triangles(inputs.matrix_files, inputs.atlas_regions)))


def region_missing(averaged: DataFrame, atlas_regions: DataFrame) -> DataFrame:
    """(subject, strategy, atlas, roi) for regions whose every pair has NULL y in a subject's average.

    Each NULL edge is counted at both of its regions; a region is missing when its count reaches R-1.
    """
    nulls = with_pairs(averaged.where(F.col("y").isNull()), atlas_regions)
    ends = nulls.select("subject", "strategy", "atlas", F.explode(F.array("i", "j")).alias("roi"))
    counts = ends.groupBy("subject", "strategy", "atlas", "roi").agg(F.count(F.lit(1)).alias("n"))
    sizes = F.broadcast(atlas_sizes(atlas_regions))
    return counts.join(sizes, "atlas").where(F.col("n") == F.col("n_regions") - 1).select(
        "subject", "strategy", "atlas", "roi"
    )


def subject_missing_edges(inputs: StudyInputs) -> DataFrame:
    """Subjects whose averaged connectome still has NULL cells: n_null_edges and the wholly missing regions."""
    averaged = materialize(all_run_averages(inputs))
    nulls = averaged.where(F.col("y").isNull()).groupBy("subject", "strategy", "atlas").agg(
        F.count(F.lit(1)).alias("n_null_edges")
    )
    regions = region_missing(averaged, inputs.atlas_regions).groupBy("subject", "strategy", "atlas").agg(
        F.array_sort(F.collect_list(F.col("roi").cast("int"))).alias("null_regions")
    )
    return nulls.join(regions, ["subject", "strategy", "atlas"], "left").select(
        "subject", "strategy", "atlas", "n_null_edges",
        F.coalesce(F.col("null_regions"), F.array().cast("array<int>")).alias("null_regions"),
    )


def region_coverage(inputs: StudyInputs) -> DataFrame:
    """Per strategy, atlas and region: subjects with a valid matrix, and those missing the region entirely."""
    averaged = materialize(all_run_averages(inputs))
    groups = averaged.select("subject", "strategy", "atlas").distinct().groupBy("strategy", "atlas").agg(
        F.count(F.lit(1)).alias("n_subjects")
    )
    missing = region_missing(averaged, inputs.atlas_regions).groupBy("strategy", "atlas", "roi").agg(
        F.count(F.lit(1)).alias("n_missing")
    )
    rois = F.broadcast(atlas_rows(inputs.atlas_regions))
    cells = groups.join(rois, "atlas")
    out = cells.join(missing, ["strategy", "atlas", "roi"], "left").withColumn(
        "n_missing", F.coalesce(F.col("n_missing"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "strategy", "atlas", F.col("roi").cast("int").alias("roi"), "label", "n_subjects", "n_missing",
        (F.col("n_missing") / F.col("n_subjects")).alias("share_missing"),
    )


def run_pairing_audit(inputs: StudyInputs) -> DataFrame:
    """Per run entity tuple: the sidecar's parse status and the matrix's validity, either side NULL if absent."""
    side = parsed_sidecars(inputs.sidecar_files, catalogued=True).groupBy(*RUN_KEYS).agg(
        F.max_by("status", "modified_at").alias("sidecar_status")
    )
    mat = parsed_matrices(inputs.matrix_files, inputs.atlas_regions, catalogued=True).groupBy(*RUN_KEYS).agg(
        F.max_by("valid", "modified_at").alias("matrix_valid")
    )
    return side.join(mat, RUN_KEYS, "full_outer").select(*RUN_KEYS, "sidecar_status", "matrix_valid")


def quarantined_files(inputs: StudyInputs) -> DataFrame:
    """Every unusable current run file with its reason (sidecar parse status or matrix validation reason)."""
    side = parsed_sidecars(inputs.sidecar_files).where(F.col("status") != F.lit("ok")).select(
        "path", F.lit("sidecar").alias("kind"), "subject", "strategy", "atlas", F.col("status").alias("reason")
    )
    mat = parsed_matrices(inputs.matrix_files, inputs.atlas_regions).where(~F.col("valid")).select(
        "path", F.lit("matrix").alias("kind"), "subject", "strategy", "atlas", "reason"
    )
    return side.unionByName(mat)


def motion_summary(inputs: StudyInputs) -> DataFrame:
    """Head motion and motion exclusions per strategy, site and diagnosis (NULL groups kept)."""
    subjects = phenotype_subjects(scan_phenotype(inputs.participants)).where(F.col("n_rows") == 1).select(
        "subject", F.col("row.site").alias("site"), F.col("row.diagnosis").alias("diagnosis")
    )
    motion = motion_by_subject(parsed_sidecars(inputs.sidecar_files))
    j = motion.join(subjects, "subject")
    return j.groupBy("strategy", "site", "diagnosis").agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.count(F.when(F.col("passed"), F.lit(1))).alias("n_passed"),
        F.avg(F.when(F.col("passed"), F.col("mean_fd"))).alias("mean_fd"),
    )


def validate_analysis_specs(sweep: Sweep) -> DataFrame:
    """Per study: known atlas, matrix files present, both groups present and covariate columns known."""
    spark = sweep.spark
    known_atlases = {r["atlas"] for r in atlas_sizes(sweep.inputs.atlas_regions).collect()}
    pairs = sorted({(s.strategy, s.atlas) for s in sweep.specs})
    files = current_run_matrices(sweep.inputs.matrix_files, pairs, catalogued=False).groupBy("strategy", "atlas").agg(
        F.count(F.lit(1)).alias("n_matrix_files")
    )
    counts = sweep.group_counts
    cols = set(sweep.inputs.participants.columns)
    rows = []
    for s in sweep.specs:
        named = [*s.categorical_covariates, *s.numerical_covariates]
        cases, controls = counts[s.spec_id]
        rows.append((s.spec_id, s.strategy, s.atlas, s.atlas in known_atlases, cases, controls,
                     all(n in cols for n in named)))
    base = spark.createDataFrame(
        rows, "spec_id bigint, strategy string, atlas string, atlas_known boolean, n_cases bigint, "
              "n_controls bigint, covariates_known boolean",
    )
    out = base.join(F.broadcast(files), ["strategy", "atlas"], "left").withColumn(
        "n_matrix_files", F.coalesce(F.col("n_matrix_files"), F.lit(0)).cast("bigint")
    )
    valid = (
        F.col("atlas_known") & (F.col("n_matrix_files") > 0) & (F.col("n_cases") > 0)
        & (F.col("n_controls") > 0) & F.col("covariates_known")
    )
    return out.select(
        "spec_id", "atlas_known", "n_matrix_files", "n_cases", "n_controls", "covariates_known", valid.alias("valid")
    )


def cohort_summary(sweep: Sweep, spec_id: int) -> DataFrame:
    """Counts of one study: sheet subjects, prepared subjects, cases, controls, edges, testable and
    significant edges, residual df.  The last three are NULL when the study cannot be fitted."""
    spark = sweep.spark
    spec = next(s for s in sweep.specs if s.spec_id == spec_id)
    cases, controls = sweep.group_counts[spec_id]
    if cases == 0 and controls == 0:
        raise ValueError(f"study {spec_id}: neither {spec.case_group!r} nor {spec.control_group!r} has a subject")
    ledger = sweep.ledger.where(F.col("spec_id") == spec_id)
    counts = ledger.agg(
        F.count(F.lit(1)).alias("n_phenotype"),
        F.count(F.when(F.col("status").isin("included", "not_in_contrast"), F.lit(1))).alias("n_prepared"),
    ).collect()[0]
    sizes = {r["atlas"]: int(r["n_regions"]) for r in atlas_sizes(sweep.inputs.atlas_regions).collect()}
    r = sizes.get(spec.atlas, 0)
    n_testable = n_sig = df = None
    if sweep.failure_reason(spec_id) is None:
        res = sweep.results.where(F.col("spec_id") == spec_id).agg(
            F.count("pvals").alias("t"), F.count(F.when(F.col("qval") <= 0.05, F.lit(1))).alias("s")
        ).collect()[0]
        n_testable, n_sig = int(res["t"]), int(res["s"])
        df = sweep.fits[spec_id][0].df
    row = (int(counts["n_phenotype"]), int(counts["n_prepared"]), cases, controls, cases + controls,
           r * (r - 1) // 2, n_testable, n_sig, df)
    return spark.createDataFrame(
        [row], "n_phenotype bigint, n_prepared bigint, n_cases bigint, n_controls bigint, n_model bigint, "
               "n_edges bigint, n_testable bigint, n_significant bigint, df bigint",
    )


def strategy_significance_summary(sweep: Sweep) -> DataFrame:
    """One row per study: status, group sizes, df, testable and significant edges, smallest q."""
    spark = sweep.spark
    stats = sweep.results.groupBy("spec_id").agg(
        F.count("pvals").alias("n_testable"),
        F.count(F.when(F.col("qval") <= 0.05, F.lit(1))).alias("n_significant"),
        F.min("qval").alias("min_qval"),
    )
    rows = []
    for s in sweep.specs:
        cases, controls = sweep.group_counts[s.spec_id]
        ok = sweep.failure_reason(s.spec_id) is None
        rows.append((s.spec_id, s.strategy, s.atlas, "ok" if ok else "failed", cases, controls,
                     sweep.fits[s.spec_id][0].df if ok else None))
    base = spark.createDataFrame(
        rows, "spec_id bigint, strategy string, atlas string, status string, n_cases bigint, n_controls bigint, df bigint"
    )
    return base.join(stats, "spec_id", "left").select(
        "spec_id", "strategy", "atlas", "status", "n_cases", "n_controls", "df",
        "n_testable", "n_significant", "min_qval",
    )


def significant_edges(sweep: Sweep, alpha: float = 0.05) -> DataFrame:
    """Edges of every study with q <= alpha (exactly those BH rejects at level alpha)."""
    return sweep.results.where(F.col("qval") <= F.lit(alpha)).select(
        "spec_id", "strategy", "atlas", "edge_id", "label_i", "label_j", "betas", "stand_betas", "pvals", "qval"
    )


def _with_family(sweep: Sweep) -> DataFrame:
    specs = F.broadcast(sweep.specs_df.select("spec_id", *FAMILY[1:]))
    return sweep.results.join(specs, "spec_id")


def edge_consistency_across_strategies(sweep: Sweep) -> DataFrame:
    """Per spec family (equal atlas, groups and covariates) and edge: how consistently the effect appears."""
    r = _with_family(sweep)
    testable = F.col("pvals").isNotNull()
    return r.groupBy(*FAMILY, "edge_id").agg(
        F.count_distinct("spec_id").alias("n_specs"),
        F.count(F.when(testable, F.lit(1))).alias("n_testable"),
        F.count(F.when(F.col("qval") <= 0.05, F.lit(1))).alias("n_significant"),
        F.count(F.when(testable & (F.col("betas") > 0), F.lit(1))).alias("n_positive"),
        F.avg(F.when(testable, F.col("stand_betas"))).alias("mean_stand_betas"),
    )


def strategy_agreement(sweep: Sweep) -> DataFrame:
    """Per pair of studies of one family (spec_a < spec_b): Pearson correlation of stand_betas over
    edges where both have one, and counts of edges significant in both or either.

    The pairing is over studies of a family, a configuration-sized set, joined edge by edge.
    """
    r = _with_family(sweep).select(*FAMILY, "spec_id", "edge_id", "stand_betas", "qval")
    a = r.select(*FAMILY, "edge_id", F.col("spec_id").alias("spec_a"), F.col("stand_betas").alias("xa"), F.col("qval").alias("qa"))
    b = r.select(*FAMILY, "edge_id", F.col("spec_id").alias("spec_b"), F.col("stand_betas").alias("xb"), F.col("qval").alias("qb"))
    cond = [a[c].eqNullSafe(b[c]) for c in FAMILY] + [a["edge_id"] == b["edge_id"], a["spec_a"] < b["spec_b"]]
    j = a.join(b, cond).select("spec_a", "spec_b", "xa", "xb", "qa", "qb")
    both = F.col("xa").isNotNull() & F.col("xb").isNotNull()
    g = j.groupBy("spec_a", "spec_b").agg(
        F.count(F.when(both, F.lit(1))).alias("n_edges"),
        F.corr(F.when(both, F.col("xa")), F.when(both, F.col("xb"))).alias("r"),
        F.stddev_pop(F.when(both, F.col("xa"))).alias("sa"),
        F.stddev_pop(F.when(both, F.col("xb"))).alias("sb"),
        F.count(F.when((F.col("qa") <= 0.05) & (F.col("qb") <= 0.05), F.lit(1))).alias("n_sig_both"),
        F.count(F.when((F.col("qa") <= 0.05) | (F.col("qb") <= 0.05), F.lit(1))).alias("n_sig_either"),
    )
    ok = (F.col("n_edges") >= 3) & (F.col("sa") > 0) & (F.col("sb") > 0)
    return g.select(
        "spec_a", "spec_b", "n_edges", F.when(ok, F.col("r")).alias("correlation"), "n_sig_both", "n_sig_either"
    )


def region_significance_degree(sweep: Sweep) -> DataFrame:
    """Per fitted study and region of its atlas: testable and significant edges touching it, and the sum
    of absolute standardised effects of the significant ones."""
    r = sweep.results
    ends = r.select("spec_id", "atlas", F.explode(F.array("i", "j")).alias("roi"), "pvals", "qval", "stand_betas")
    sig = F.col("qval") <= 0.05
    g = ends.groupBy("spec_id", "roi").agg(
        F.count("pvals").alias("n_testable"),
        F.count(F.when(sig, F.lit(1))).alias("n_significant"),
        F.sum(F.when(sig, F.abs("stand_betas"))).alias("s"),
    )
    fitted = sweep.spark.createDataFrame([(s.spec_id, s.atlas) for s in sweep.fitted_specs], "spec_id bigint, atlas string")
    cells = fitted.join(F.broadcast(atlas_rows(sweep.inputs.atlas_regions)), "atlas")
    out = cells.join(g, ["spec_id", "roi"], "left")
    return out.select(
        "spec_id", F.col("roi").cast("int").alias("roi"), "label",
        F.coalesce(F.col("n_testable"), F.lit(0)).cast("bigint").alias("n_testable"),
        F.coalesce(F.col("n_significant"), F.lit(0)).cast("bigint").alias("n_significant"),
        F.coalesce(F.col("s"), F.lit(0.0)).alias("sum_abs_stand_betas"),
    )


def strategy_cohort_overlap(sweep: Sweep) -> DataFrame:
    """Per phenotype subject: the studies that include it."""
    n_specs = len(sweep.specs)
    inc = F.col("status") == F.lit("included")
    return sweep.ledger.groupBy("subject").agg(
        F.count(F.when(inc, F.lit(1))).alias("n_included"),
        F.array_sort(F.collect_list(F.when(inc, F.col("spec_id")))).alias("included_specs"),
    ).withColumn("n_specs", F.lit(n_specs).cast("bigint"))


def sweep_exclusion_counts(sweep: Sweep) -> DataFrame:
    """Subjects per study and ledger status."""
    return sweep.ledger.groupBy("spec_id", "strategy", "status").agg(F.count(F.lit(1)).alias("n_subjects"))


def edge_effect_sizes(sweep: Sweep, spec_id: int) -> DataFrame:
    """Unadjusted group difference per edge of one study: case and control means, pooled sample SD and
    Cohen's d = (case mean - control mean) / pooled SD over cohort subjects with a value.

    d is NULL when either group has no value, when there are fewer than two degrees of freedom or when
    the pooled SD is 0.  One aggregation per edge over the study's subject-by-edge stack.
    """
    s = sweep.cohort_stack.where(F.col("spec_id") == spec_id)
    case, ctrl = F.col("is_case") == 1.0, F.col("is_case") == 0.0
    g = s.groupBy("atlas", "edge_id").agg(
        F.count(F.when(case, F.col("y"))).alias("n_cases"),
        F.count(F.when(ctrl, F.col("y"))).alias("n_controls"),
        F.avg(F.when(case, F.col("y"))).alias("case_mean"),
        F.avg(F.when(ctrl, F.col("y"))).alias("control_mean"),
        F.var_samp(F.when(case, F.col("y"))).alias("v1"),
        F.var_samp(F.when(ctrl, F.col("y"))).alias("v0"),
    )
    dof = F.col("n_cases") + F.col("n_controls") - 2
    pooled = F.sqrt(
        F.try_divide(
            F.coalesce((F.col("n_cases") - 1) * F.col("v1"), F.lit(0.0))
            + F.coalesce((F.col("n_controls") - 1) * F.col("v0"), F.lit(0.0)),
            dof.cast("double"),
        )
    )
    ok = (F.col("n_cases") > 0) & (F.col("n_controls") > 0) & (dof > 0)
    g = g.withColumn("pooled_sd", F.when(ok, pooled))
    d = F.when(F.col("pooled_sd") > 0, (F.col("case_mean") - F.col("control_mean")) / F.col("pooled_sd"))
    out = with_pairs(g.withColumn("cohen_d", d), sweep.inputs.atlas_regions)
    return out.select(
        "edge_id", "i", "j", "n_cases", "n_controls", "case_mean", "control_mean", "pooled_sd", "cohen_d"
    )
