"""Other groupings, site meta-analysis, permutation p-values, signatures, motion benchmark and study folders, each against
NumPy on the made-up study."""

import csv
import itertools
import math
import os
import uuid

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from edgewise.plans import permutation
from edgewise.plans.permutation import largest_statistics, permutation_sweep
from edgewise.plans.signatures import signature_scores
from edgewise.plans.site_meta import combine_sites, site_meta_analysis
from edgewise.plans.specs import StudySpec
from edgewise.plans.sweep import Sweep
from tests import brute, fakes

STUDY = StudySpec(strategy=fakes.STRATEGY, atlas=fakes.ATLAS)
CELLS = np.triu_indices(fakes.R, 1)


def edge_values(truth, subjects):
    """Run-averaged values, subjects x edges, straight from the made-up matrices."""
    out = []
    for s in subjects:
        runs = np.array([m[CELLS] for m in truth[s][4]])
        seen = (~np.isnan(runs)).sum(axis=0)
        out.append(np.where(seen > 0, np.nansum(runs, axis=0) / np.maximum(seen, 1), np.nan))
    return np.array(out)


def design(truth, subjects, group, gender=True):
    rows = [[1.0, truth[s][1], truth[s][3], *([float(truth[s][2] == "M")] if gender else []), group(s)] for s in subjects]
    return np.array(rows)


def site_of(inputs):
    rows = inputs.participants.select("participant_id", "site").collect()
    return {r[0] if r[0].startswith("sub-") else f"sub-{r[0]}": r[1] for r in rows}


def same(got, wanted, **kw):
    assert got is None if wanted is None else got == pytest.approx(wanted, **kw)


def test_groups_from_another_column(spark):
    inputs, truth = fakes.make_inputs(spark, n_case=4, n_control=12)
    spec = StudySpec(
        strategy=fakes.STRATEGY, atlas=fakes.ATLAS, group_column="gender", case_group="F", control_group="M", base_categorical=(),
        subset=("diagnosis", "CTRL"),
    )
    subjects = [s for s in truth if truth[s][0] == 0.0]
    X, Y = design(truth, subjects, lambda s: float(truth[s][2] == "F"), gender=False), edge_values(truth, subjects)
    rows = {r["edge_id"]: r for r in Sweep(inputs, [spec]).results.collect()}
    assert len(rows) == Y.shape[1] and any(r["pvals"] is not None for r in rows.values())
    for e, r in rows.items():
        complete = not np.isnan(Y[:, e]).any()
        beta, _, t, p, df = brute.ols_contrast(X, Y[:, e], 3) if complete else (None,) * 5
        same(r["betas"], beta, rel=1e-7)
        same(r["t"], t, rel=1e-7)
        same(r["pvals"], p, rel=1e-6)


def test_unknown_group_column_fails_alone(spark):
    inputs, _ = fakes.make_inputs(spark)
    sweep = Sweep(inputs, [STUDY, StudySpec(spec_id=1, strategy=fakes.STRATEGY, atlas=fakes.ATLAS, group_column="no-such")])
    assert "no-such" in sweep.failure_reason(1) and sweep.failure_reason(0) is None


def test_sites_combine_as_in_numpy(spark):
    inputs, truth = fakes.make_inputs(spark, n_case=12, n_control=12)
    site = site_of(inputs)
    rows = {r["edge_id"]: r for r in site_meta_analysis(Sweep(inputs, [STUDY])).collect()}
    effects = {e: [] for e in range(len(CELLS[0]))}
    for name in ("siteA", "siteB"):
        subjects = [s for s in truth if site[s] == name]
        X, Y = design(truth, subjects, lambda s: truth[s][0]), edge_values(truth, subjects)
        for e in effects:
            if not np.isnan(Y[:, e]).any():
                beta, se, *_ = brute.ols_contrast(X, Y[:, e], 4)
                effects[e].append((beta, se))
    assert set(rows) == {e for e, found in effects.items() if found} and {r["n_sites"] for r in rows.values()} == {1, 2}
    for e, r in rows.items():
        b, s = np.array(effects[e]).T
        w, k = 1 / s**2, len(b)
        q = float(np.sum(w * (b - np.sum(w * b) / w.sum()) ** 2))
        tau2 = max(0.0, (q - k + 1) / (w.sum() - np.sum(w**2) / w.sum())) if k > 1 else 0.0
        v = 1 / (s**2 + tau2)
        beta, se = float(np.sum(v * b) / v.sum()), float(1 / np.sqrt(v.sum()))
        assert r["n_sites"] == k and r["heterogeneity"] == pytest.approx(q, rel=1e-6, abs=1e-9)
        assert (r["betas"], r["se"]) == (pytest.approx(beta, rel=1e-6), pytest.approx(se, rel=1e-6))
        assert r["pvals"] == pytest.approx(math.erfc(abs(beta / se) / math.sqrt(2)), rel=1e-6)
    q_values = brute.bh([r["pvals"] for r in rows.values()])
    assert [r["qval"] for r in rows.values()] == pytest.approx(q_values)


def test_sites_that_differ_widen_the_error(spark):
    rows = spark.createDataFrame([(1, 0, 1.0, 0.1), (1, 0, -1.0, 0.1), (1, 1, 0.5, 0.1)], "spec_id long, edge_id int, betas double, se double")
    apart, alone = combine_sites(rows).orderBy("edge_id").collect()
    assert apart["se"] == pytest.approx(1.0) and apart["heterogeneity"] == pytest.approx(200.0)
    assert alone["n_sites"] == 1 and alone["heterogeneity"] == 0.0 and alone["se"] == pytest.approx(0.1)


def every_order(X, Y, case):
    """Share of all orders of the reduced model's residuals whose largest |t| reaches each edge's own."""
    Z = np.delete(X, case, axis=1)
    fitted = Z @ np.linalg.pinv(Z) @ Y
    own = np.array([abs(brute.ols_contrast(X, y, case)[2]) for y in Y.T])
    orders = list(itertools.permutations(range(len(Y))))
    reached = np.zeros(len(own))
    for order in orders:
        dealt = fitted + (Y - fitted)[list(order)]
        reached += max(abs(brute.ols_contrast(X, y, case)[2]) for y in dealt.T) >= own * (1 - 1e-9)
    return own, reached / len(orders)


def test_permutations_match_every_order():
    rng = np.random.default_rng(3)
    X = np.column_stack([np.ones(6), rng.normal(size=6), [0, 0, 0, 1, 1, 1]])
    Y = rng.normal(size=(6, 3)) + np.outer(X[:, 2], [0.0, 1.0, 4.0])
    own, exact = every_order(X, Y, 2)
    basis, _ = np.linalg.qr(X)
    largest = largest_statistics(Y, basis, np.linalg.pinv(X)[2], 3, 5000, [1, 1])
    found = [(1 + np.sum(largest >= t * (1 - 1e-8))) / 5001 for t in own]
    assert np.all(np.abs(found - exact) <= 0.01 + 0.1 * exact)


def test_permutation_sweep_does_not_depend_on_blocks(spark):
    inputs, _ = fakes.make_inputs(spark)
    sweep = Sweep(inputs, [STUDY])
    whole, single = ({r["edge_id"]: r for r in permutation_sweep(sweep, 500, block_cells=n).collect()} for n in (1 << 20, 1))
    tested = sorted((r for r in whole.values() if r["t"] is not None), key=lambda r: -abs(r["t"]))
    assert len(whole) == len(CELLS[0]) and 0 < len(tested) < len(whole)
    assert all(0 < a["p_fwe"] <= b["p_fwe"] <= 1 for a, b in zip(tested, tested[1:]))
    assert all(r["p_fwe"] is None for r in whole.values() if r["t"] is None)
    assert {e: r["p_fwe"] for e, r in whole.items()} == {e: r["p_fwe"] for e, r in single.items()}


def test_every_block_of_permuted_edges_has_its_own_task(spark, tmp_path, monkeypatch):
    def noted(*args):
        (tmp_path / f"{TaskContext.get().partitionId()}-{uuid.uuid4().hex}").touch()
        return largest_statistics(*args)

    monkeypatch.setattr(permutation, "largest_statistics", noted)
    inputs, _ = fakes.make_inputs(spark)
    permutation_sweep(Sweep(inputs, [STUDY]), 10, block_cells=1)
    tasks = [name.split("-")[0] for name in os.listdir(tmp_path)]
    assert len(tasks) == len(set(tasks)) == len(CELLS[0])


def test_signatures_of_outsiders(spark):
    inputs, truth = fakes.make_inputs(spark, n_case=5, n_control=9)
    relabelled = F.when(F.col("participant_id").isin("014", "sub-13"), "BIP").otherwise(F.col("diagnosis"))
    inputs = type(inputs)(inputs.participants.withColumn("diagnosis", relabelled), inputs.atlas_regions, inputs.sidecar_files, inputs.matrix_files)
    sweep = Sweep(inputs, [STUDY])
    scores = {r["subject"]: r for r in signature_scores(sweep).collect()}
    outside = {r["subject"] for r in sweep.ledger.where("status = 'not_in_contrast'").collect()}
    assert set(scores) == outside and outside
    cohort = [s for s in truth if s not in outside]
    X, Y = design(truth, cohort, lambda s: truth[s][0]), edge_values(truth, cohort)
    betas = (np.linalg.pinv(X) @ Y)[4]
    controls = Y[[truth[s][0] == 0.0 for s in cohort]].mean(axis=0)
    for s, r in scores.items():
        profile = edge_values(truth, [s])[0] - controls
        both = ~np.isnan(profile) & ~np.isnan(betas)
        assert r["n_edges"] == both.sum() and r["diagnosis"] == "BIP"
        same(r["score"], np.corrcoef(profile[both], betas[both])[0, 1] if both.sum() >= 3 else None, rel=1e-6)


def test_absent_group_keeps_its_design(spark):
    inputs, truth = fakes.make_inputs(spark)
    sweep = Sweep(inputs, [StudySpec(strategy=fakes.STRATEGY, atlas=fakes.ATLAS, case_group="none of these")])
    fit, own = sweep.solutions[0]
    assert fit.n == sum(t[0] == 0.0 for t in truth.values()) and len(own) == 5 and not fit.estimable
    assert "no case subject" in sweep.failure_reason(0) and sweep.results.count() == 0
