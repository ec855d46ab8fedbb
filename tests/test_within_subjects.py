"""Run agreement, task contrasts and network studies against NumPy, on made-up runs."""

import json
from dataclasses import replace

import numpy as np
import pytest

from edgewise.plans.inputs import StudyInputs
from edgewise.plans.networks import network_sweep
from edgewise.plans.specs import StudySpec
from edgewise.plans.sweep import Sweep
from edgewise.plans.within_subjects import run_reliability, task_contrast
from tests import brute, fakes
from tests.test_study_variants import CELLS, edge_values


@pytest.fixture(scope="module")
def runs(spark):
    """Runs of two tasks for nine subjects: (subject, task, fd_mean, matrix), one region missing in some, one edge constant."""
    rng, out, sidecars, matrices = np.random.default_rng(3), [], [], []
    for k in range(9):
        subject = f"sub-{k}"
        for run in range(1, 2 + k % 4):
            task, fd, m = ("movie" if run % 2 == 0 else "rest"), float(rng.integers(5, 45)) / 100, fakes.symmetric(rng)
            m[0, 1] = m[1, 0] = 0.25
            if (k + run) % 5 == 0:
                m[2, :] = m[:, 2] = np.nan
            text, content = fakes.matrix_text(m), json.dumps({"FDMean": fd, "FDMax": 3.5 if k == 8 else 1.0})
            sidecars.append((fakes.run_path(subject, "Base", fakes.ATLAS, run, "sidecar", task=task), fakes.T0, len(content), content))
            matrices.append((fakes.run_path(subject, "Base", fakes.ATLAS, run, "matrix", task=task), fakes.T0, len(text), text))
            if k != 8:
                out.append((subject, task, fd, m[CELLS]))
    # A matrix without a sidecar of its own counts for agreement only.
    extra = fakes.symmetric(rng)
    matrices.append((fakes.run_path("sub-3", "Base", fakes.ATLAS, 9, "matrix"), fakes.T0, 1, fakes.matrix_text(extra)))
    inputs = StudyInputs(
        spark.createDataFrame([], fakes.PARTICIPANT_SCHEMA), spark.createDataFrame(fakes.atlas_rows(), fakes.ATLAS_SCHEMA),
        spark.createDataFrame(sidecars, fakes.LISTING_SCHEMA), spark.createDataFrame(matrices, fakes.LISTING_SCHEMA),
    )
    return inputs, out, ("sub-3", None, None, extra[CELLS])


def test_run_agreement(runs):
    inputs, paired, lone = runs
    rows = {r["edge_id"]: r for r in run_reliability(inputs).collect()}
    assert len(rows) == len(CELLS[0])
    for edge, row in rows.items():
        groups = {}
        for subject, _, _, cells in [*paired, lone]:
            if not np.isnan(cells[edge]):
                groups.setdefault(subject, []).append(cells[edge])
        values = np.concatenate(list(groups.values()))
        a, n = len(groups), len(values)
        between = sum(len(g) * (np.mean(g) - values.mean()) ** 2 for g in groups.values()) / (a - 1)
        within = sum(np.sum((g - np.mean(g)) ** 2) for g in groups.values()) / (n - a)
        k = (n - sum(len(g) ** 2 for g in groups.values()) / n) / (a - 1)
        assert (row["n_subjects"], row["n_runs"]) == (a, n)
        assert row["icc"] == pytest.approx((between - within) / (between + (k - 1) * within), rel=1e-9)


def test_task_contrast_equals_a_fit_with_subject_terms(runs):
    inputs, paired, _ = runs
    rows = {r["edge_id"]: r for r in task_contrast(inputs).collect()}
    p_values = {}
    for edge, row in rows.items():
        used = [r for r in paired if not np.isnan(r[3][edge])]
        names = sorted({r[0] for r in used})
        design = np.array([[*(float(r[0] == s) for s in names), r[2], float(r[1] == "movie")] for r in used])
        beta, _, _, p, df = brute.ols_contrast(design, np.array([r[3][edge] for r in used]), design.shape[1] - 1)
        both = sum({"movie", "rest"} == {r[1] for r in used if r[0] == s} for s in names)
        assert (row["n_runs"], row["n_subjects"], row["df"]) == (len(used), both, df)
        assert row["betas"] == pytest.approx(beta, rel=1e-7, abs=1e-12)
        if np.ptp([r[3][edge] for r in used]) == 0:
            assert row["pvals"] is None and row["qval"] is None
        else:
            assert row["pvals"] == pytest.approx(p, rel=1e-6)
            p_values[edge] = row["pvals"]
    assert len(p_values) < len(rows)
    assert [rows[e]["qval"] for e in p_values] == pytest.approx(brute.bh(list(p_values.values())))


def test_no_runs_of_the_task_leave_the_edges_without_a_contrast(runs):
    assert {(r["n_subjects"], r["betas"], r["qval"]) for r in task_contrast(runs[0], task="nap").collect()} == {(0, None, None)}


def test_networks_fit_as_in_numpy(spark):
    inputs, truth = fakes.make_inputs(spark, n_case=7, n_control=7)
    regions = [(*row[:4], network) for row, network in zip(fakes.atlas_rows(), ("b", "a", "b", None), strict=True)]
    inputs = replace(inputs, atlas_regions=spark.createDataFrame(regions + regions[:1], fakes.ATLAS_SCHEMA))
    rows = {(r["network_a"], r["network_b"]): r for r in network_sweep(Sweep(inputs, [StudySpec(strategy=fakes.STRATEGY, atlas=fakes.ATLAS)])).collect()}
    subjects = list(truth)
    pairs = list(zip(*CELLS, strict=True))
    values = edge_values(truth, subjects)
    design = np.array([[1.0, truth[s][1], truth[s][3], float(truth[s][2] == "M"), truth[s][0]] for s in subjects])
    wanted = {("a", "b"): [pairs.index((0, 1)), pairs.index((1, 2))], ("b", "b"): [pairs.index((0, 2))]}
    assert {k: r["n_edges"] for k, r in rows.items()} == {k: len(v) for k, v in wanted.items()}
    for key, edges in wanted.items():
        seen = (~np.isnan(values[:, edges])).sum(axis=1)
        if (seen == 0).any():
            assert rows[key]["betas"] is None
            continue
        y = np.nansum(values[:, edges], axis=1) / seen
        beta, _, _, p, _ = brute.ols_contrast(design, y, 4)
        assert (rows[key]["betas"], rows[key]["pvals"]) == (pytest.approx(beta, rel=1e-6), pytest.approx(p, rel=1e-6))
