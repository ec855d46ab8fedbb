"""QC and sweep reports on the made-up study, against values known by construction."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgewise import jobs
from edgewise.plans.lineage import work_folder
from tests import fakes


@pytest.fixture(scope="module")
def made_up(spark):
    folder = work_folder(spark, "made-up-tables")
    truth = fakes.write_tables(spark, folder)
    return folder, truth


def hole_edges():
    iu = np.triu_indices(fakes.R, 1)
    return sorted(e for e in range(len(iu[0])) if fakes.HOLE_REGION in (iu[0][e], iu[1][e]))


def test_void_edges_name_the_subject(spark, made_up):
    folder, _ = made_up
    got = {r["edge_id"]: r for r in jobs.void_edges(spark, folder).collect()}
    assert sorted(got) == hole_edges()
    assert all(r["missing_subjects"] == [fakes.HOLE_SUBJECT] and r["n_missing"] == 1 for r in got.values())
    study = {r["edge_id"]: r for r in jobs.case_control_glm(spark, folder).collect()}
    assert sorted(e for e, r in study.items() if r["betas"] is None) == hole_edges()


def test_subject_missing_edges_and_coverage(spark, made_up):
    folder, truth = made_up
    miss = {r["subject"]: r for r in jobs.subject_missing_edges(spark, folder).collect()}
    assert miss[fakes.HOLE_SUBJECT]["null_regions"] == [fakes.HOLE_REGION]
    assert miss[fakes.HOLE_SUBJECT]["n_null_edges"] == fakes.R - 1
    cov = {r["roi"]: r for r in jobs.region_coverage(spark, folder).where(F.col("atlas") == fakes.TABLE_ATLAS).collect()}
    assert sorted(cov) == list(range(fakes.R))
    n_valid = len(truth) + 2  # two more subjects (motion-excluded) still have valid matrices
    assert all(r["n_subjects"] == n_valid for r in cov.values())
    assert cov[fakes.HOLE_REGION]["n_missing"] == 1 and sum(r["n_missing"] for r in cov.values()) == 1


def test_quarantine_and_pairing(spark, made_up):
    folder, _ = made_up
    q = {(r["subject"], r["kind"]): r["reason"] for r in jobs.quarantined_files(spark, folder).collect()}
    assert q[("sub-778", "sidecar")] == "unparseable"
    assert q[("sub-779", "matrix")] == "shape"
    audit = {r["subject"]: r for r in jobs.run_pairing_audit(spark, folder).where(F.col("atlas") == fakes.TABLE_ATLAS).collect()}
    assert audit["sub-779"]["sidecar_status"] == "ok" and audit["sub-779"]["matrix_valid"] is False
    other = jobs.run_pairing_audit(spark, folder).where(F.col("atlas") == "other9").collect()
    assert other and all(r["matrix_valid"] is None for r in other)


def test_sweep_reports(spark, made_up):
    folder, truth = made_up
    counts = jobs.sweep_exclusion_counts(spark, folder).collect()
    n_subjects = jobs.normalize_subject_id(spark, folder).select("subject").distinct().count()
    for sid in (1, 2, 3):
        assert sum(r["n_subjects"] for r in counts if r["spec_id"] == sid) == n_subjects
    summary = {r["spec_id"]: r for r in jobs.strategy_significance_summary(spark, folder).collect()}
    assert summary[1]["status"] == "ok" and summary[3]["status"] == "failed" and summary[3]["n_testable"] is None
    valid = {r["spec_id"]: r for r in jobs.validate_analysis_specs(spark, folder).collect()}
    assert valid[1]["valid"] and valid[3]["covariates_known"] is False and not valid[3]["valid"]
    missing = jobs.missing_covariate_check(spark, folder).collect()
    assert {r["column_name"] for r in missing} == {"no_such_column"}
    assert len(missing) == len(truth)
    overlap = {r["subject"]: r for r in jobs.strategy_cohort_overlap(spark, folder).collect()}
    assert overlap[fakes.HOLE_SUBJECT]["included_specs"] == [1, 2, 3] and overlap["sub-777"]["n_included"] == 0
    degree = jobs.region_significance_degree(spark, folder).collect()
    fitted = {r["spec_id"] for r in summary.values() if r["status"] == "ok"}
    assert len(degree) == len(fitted) * fakes.R
    for r in degree:
        assert r["n_testable"] == (0 if r["roi"] == fakes.HOLE_REGION else fakes.R - 2)
        assert r["n_significant"] <= r["n_testable"] and r["sum_abs_stand_betas"] >= 0
    agree = jobs.strategy_agreement(spark, folder).collect()
    assert all(r["spec_a"] < r["spec_b"] for r in agree)


def test_cohort_summary_and_rank(spark, made_up):
    folder, truth = made_up
    s = jobs.cohort_summary(spark, folder).first()
    n_case = sum(1 for t in truth.values() if t[0] == 1.0)
    assert (s["n_cases"], s["n_controls"]) == (n_case, len(truth) - n_case)
    assert s["n_edges"] == fakes.R * (fakes.R - 1) // 2 and s["n_testable"] == s["n_edges"] - len(hole_edges())
    r = jobs.design_rank(spark, folder).first()
    assert r["n_subjects"] == len(truth) and r["df"] == s["df"] == len(truth) - r["rank"] and r["estimable"]
