"""The shared-design fit against a NumPy pseudo-inverse brute force, per edge."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgewise.plans.inputs import read_inputs
from edgewise.plans.specs import StudySpec, load_specs
from edgewise.plans.sweep import StudyError, Sweep
from tests import brute, fakes


def numpy_study(sweep: Sweep, spec_id: int):
    """Design and edge values collected from the sweep's own cohort tables, fitted edge by edge in NumPy."""
    design = sweep.design_long.where(F.col("spec_id") == spec_id).toPandas()
    X = design.pivot(index="subject", columns="term", values="value")
    terms = [t.name for t in sweep.terms[spec_id]]
    X = X[terms]
    edges = sweep.cohort_stack.where(F.col("spec_id") == spec_id).select("subject", "edge_id", "y", "is_case").toPandas()
    Y = edges.pivot(index="subject", columns="edge_id", values="y").loc[X.index]
    is_case = X["is_case"].to_numpy()
    c = terms.index("is_case")
    out = {}
    for e in Y.columns:
        y = Y[e].to_numpy(dtype=float)
        if np.isnan(y).any():
            out[e] = None
            continue
        b, se, t, p, df = brute.ols_contrast(X.to_numpy(dtype=float), y, c)
        ctrl = y[is_case == 0]
        sd = float(np.std(ctrl)) if len(ctrl) else None
        sd = 1.0 if sd == 0 else sd
        if np.ptp(y) == 0:
            se = t = p = None
        out[e] = (b, se, t, p, df, b / sd)
    return out


def compare(sweep, spec_id, rel=1e-7):
    ref = numpy_study(sweep, spec_id)
    got = {r["edge_id"]: r for r in sweep.results.where(F.col("spec_id") == spec_id).collect()}
    assert set(got) == set(ref)
    pv = [(e, got[e]["pvals"]) for e in sorted(got)]
    q_ref = dict(zip([e for e, _ in pv], brute.bh([p for _, p in pv])))
    for e, r in ref.items():
        g = got[e]
        if r is None:
            assert g["betas"] is None and g["pvals"] is None and g["qval"] is None
            continue
        b, se, t, p, df, sb = r
        assert g["betas"] == pytest.approx(b, rel=rel, abs=1e-12)
        assert g["stand_betas"] == pytest.approx(sb, rel=rel, abs=1e-12)
        assert g["df"] == df
        if se is None:
            assert g["se"] is None and g["pvals"] is None
        else:
            assert g["se"] == pytest.approx(se, rel=rel)
            assert g["t"] == pytest.approx(t, rel=rel)
            assert g["pvals"] == pytest.approx(p, rel=1e-6, abs=1e-12)
            assert g["qval"] == pytest.approx(q_ref[e], rel=1e-9)
    return got


def test_made_up_study_matches_numpy(spark):
    inputs, truth = fakes.make_inputs(spark)
    spec = StudySpec(strategy=fakes.STRATEGY, atlas=fakes.ATLAS)
    sweep = Sweep(inputs, [spec])
    status = {r["subject"]: r["status"] for r in sweep.ledger.collect()}
    assert {s for s, v in status.items() if v == "included"} == set(truth)
    assert status["sub-777"] == "fd_max" and status["sub-778"] == "bad_sidecar" and status["sub-779"] == "no_matrix"
    assert status["sub-999"] == "no_sidecar" and status["sub-998"] == "no_sidecar"
    got = compare(sweep, 0)
    # the averaged value of a subject's cell equals the NaN-skipping mean of its current run files
    y = {(r["subject"], r["edge_id"]): r["y"] for r in sweep.cohort_edges.collect()}
    for subj, (_, _, _, _, mats) in truth.items():
        stack = np.array(mats)
        iu = np.triu_indices(fakes.R, 1)
        cells = stack[:, iu[0], iu[1]]
        for e in range(cells.shape[1]):
            col = cells[:, e][~np.isnan(cells[:, e])]
            if len(col) == 0:
                assert y[(subj, e)] is None
            else:
                assert y[(subj, e)] == pytest.approx(float(col.mean()))
    assert len(got) == fakes.R * (fakes.R - 1) // 2


def test_swapping_groups_negates_betas(spark):
    inputs, _ = fakes.make_inputs(spark)
    a = Sweep(inputs, [StudySpec(strategy="Base", atlas=fakes.ATLAS)]).results.collect()
    b = Sweep(inputs, [StudySpec(strategy="Base", atlas=fakes.ATLAS, case_group="CTRL", control_group="SCZ")]).results.collect()
    ra, rb = {r["edge_id"]: r for r in a}, {r["edge_id"]: r for r in b}
    assert any(ra[e]["betas"] is None for e in ra) and any(ra[e]["betas"] is not None for e in ra)
    for e in ra:
        if ra[e]["betas"] is None:
            assert rb[e]["betas"] is None and rb[e]["pvals"] is None
            continue
        assert rb[e]["betas"] == pytest.approx(-ra[e]["betas"], rel=1e-9)
        assert rb[e]["pvals"] == pytest.approx(ra[e]["pvals"], rel=1e-9)


def test_partitioning_changes_nothing(spark):
    inputs, _ = fakes.make_inputs(spark)
    spec = StudySpec(strategy="Base", atlas=fakes.ATLAS)
    base = {r["edge_id"]: r["pvals"] for r in Sweep(inputs, [spec]).results.collect()}
    shuffled = type(inputs)(
        participants=inputs.participants.repartition(5),
        atlas_regions=inputs.atlas_regions.repartition(3),
        sidecar_files=inputs.sidecar_files.repartition(7),
        matrix_files=inputs.matrix_files.repartition(7).orderBy(F.rand(1)),
    )
    again = {r["edge_id"]: r["pvals"] for r in Sweep(shuffled, [spec]).results.collect()}
    assert again.keys() == base.keys()
    for e in base:
        assert (again[e] is None and base[e] is None) or again[e] == pytest.approx(base[e], rel=1e-9)


def test_collinear_covariate_lowers_rank(spark):
    inputs, _ = fakes.make_inputs(spark)
    spec = StudySpec(strategy="Base", atlas=fakes.ATLAS, numerical_covariates=("age", "2 * age + 1"))
    sweep = Sweep(inputs, [spec])
    fit, own = sweep.solutions[0]
    assert len(own) == 6 and fit.rank == 5 and fit.estimable
    compare(sweep, 0)


def test_confounded_contrast_fails(spark):
    inputs, _ = fakes.make_inputs(spark)
    spec = StudySpec(strategy="Base", atlas=fakes.ATLAS, categorical_covariates=("diagnosis",))
    sweep = Sweep(inputs, [spec])
    with pytest.raises(StudyError):
        sweep.require_fitted(0)
    assert sweep.results.count() == 0


def test_unknown_covariate_and_equal_codes_fail(spark):
    inputs, _ = fakes.make_inputs(spark)
    specs = [
        StudySpec(spec_id=1, strategy="Base", atlas=fakes.ATLAS, numerical_covariates=("nope",)),
        StudySpec(spec_id=2, strategy="Base", atlas=fakes.ATLAS, case_group="CTRL", control_group="CTRL"),
        StudySpec(spec_id=3, strategy="Base", atlas=fakes.ATLAS),
    ]
    sweep = Sweep(inputs, specs)
    assert sweep.failure_reason(1) and sweep.failure_reason(2) and sweep.failure_reason(3) is None
    assert {r["spec_id"] for r in sweep.results.select("spec_id").distinct().collect()} == {3}


def test_sweep_equals_separate_runs(spark, sf001):
    inputs = read_inputs(spark, sf001)
    specs = [s for s in load_specs(inputs.analysis_specs) if s.spec_id in (1, 2, 23)]
    together = {(r["spec_id"], r["edge_id"]): r for r in Sweep(inputs, specs).results.collect()}
    for s in specs:
        alone = Sweep(inputs, [s])
        if alone.failure_reason(s.spec_id):
            assert not any(k[0] == s.spec_id for k in together)
            continue
        for r in alone.results.collect():
            t = together[(s.spec_id, r["edge_id"])]
            for c in ("betas", "stand_betas", "pvals", "qval"):
                assert (t[c] is None and r[c] is None) or t[c] == pytest.approx(r[c], rel=1e-9)


def test_real_tables_match_numpy(spark, sf001):
    inputs = read_inputs(spark, sf001)
    specs = [s for s in load_specs(inputs.analysis_specs) if s.spec_id in (1, 24)]
    sweep = Sweep(inputs, specs)
    for s in specs:
        if sweep.failure_reason(s.spec_id) is None:
            got = compare(sweep, s.spec_id)
            if sweep.fits[s.spec_id][0].df > 0:
                assert any(r["pvals"] is not None for r in got.values())
    assert math.isfinite(sweep.fits[1][0].g_cc)
