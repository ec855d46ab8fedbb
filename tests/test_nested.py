"""Block tests and interactions against two NumPy fits of the made-up study, and against the t-test."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgewise.functions.stats import f_upper_tail, student_t_two_sided
from edgewise.plans.nested import interaction_sweep, phenotype_scan
from edgewise.plans.specs import StudySpec
from edgewise.plans.sweep import Sweep
from tests import brute, fakes
from tests.test_study_variants import edge_values, site_of

STUDY = StudySpec(strategy=fakes.STRATEGY, atlas=fakes.ATLAS, spec_id=1, categorical_covariates=("site",), numerical_covariates=("iq", "age"))


def residual(design, y):
    rank = np.linalg.matrix_rank(design)
    return float(np.sum((y - design @ (np.linalg.pinv(design) @ y)) ** 2)), rank


def test_f_with_one_degree_is_the_two_sided_t(spark):
    rows = spark.createDataFrame([(0.3, 4), (2.5, 17), (9.0, 300)], "t double, df bigint")
    for r in rows.select(student_t_two_sided(F.col("t"), F.col("df")).alias("p"), f_upper_tail(F.col("t") ** 2, F.lit(1), F.col("df")).alias("q")).collect():
        assert r.q == pytest.approx(r.p, rel=1e-9)
    assert spark.range(1).select(f_upper_tail(F.lit(3.0), F.lit(2), F.lit(4)).alias("p")).first().p == pytest.approx(0.16)


def test_interactions_equal_two_fits_in_numpy(spark):
    inputs, truth = fakes.make_inputs(spark, n_case=14, n_control=14)
    subjects, site = list(truth), site_of(inputs)
    found = {(r["moderator"], r["edge_id"]): r for r in interaction_sweep(Sweep(inputs, [STUDY, replace(STUDY, spec_id=2, case_group="none")])).collect()}
    case, age, fd = (np.array([truth[s][k] for s in subjects]) for k in (0, 1, 3))
    iq = np.array([99.0 + int(s.removeprefix("sub-")) for s in subjects])
    man = np.array([truth[s][2] == "M" for s in subjects], float)
    place = np.array([site[s] == "siteB" for s in subjects], float)
    base = np.column_stack([np.ones(len(subjects)), age, fd, iq, man, place, case])
    values = edge_values(truth, subjects)
    assert len(found) == 4 * values.shape[1]
    for name, column in {"age": age, "gender": man, "site": place, "iq": iq}.items():
        p_values = []
        for edge in range(values.shape[1]):
            row, y = found[name, edge], values[:, edge]
            if np.isnan(y).any():
                assert row["f"] is row["pvals"] is row["qval"] is None
                continue
            (small, r0), (large, r1) = residual(base, y), residual(np.column_stack([base, case * column]), y)
            assert (row["df_num"], row["df_den"]) == (r1 - r0, len(y) - r1)
            assert row["f"] == pytest.approx((small - large) / (r1 - r0) / (large / (len(y) - r1)), rel=1e-6, abs=1e-9)
            p_values.append((edge, row["pvals"]))
        assert [found[name, e]["qval"] for e, _ in p_values] == pytest.approx(brute.bh([p for _, p in p_values]))


def test_phenotype_columns_equal_two_fits_in_numpy(spark):
    inputs, truth = fakes.make_inputs(spark, n_case=8, n_control=8)
    found = {(r["column_name"], r["edge_id"]): r for r in phenotype_scan(inputs).collect()}
    site = site_of(inputs)
    subjects = [*truth]
    columns = {
        "site": [float(site[s] == "siteB") for s in subjects], "iq": [99.0 + int(s.removeprefix("sub-")) for s in subjects],
        "diagnosis": [truth[s][0] for s in subjects], "age": [truth[s][1] for s in subjects], "gender": [float(truth[s][2] == "M") for s in subjects],
    }
    values = edge_values(truth, subjects)
    assert {c for c, _ in found} == {*columns, "handedness"} and len(found) == 6 * values.shape[1]
    assert all(found["handedness", e]["f"] is None and found["handedness", e]["df_num"] == 0 for e in range(values.shape[1]))
    for name, column in columns.items():
        others = [c for k, c in columns.items() if k in ("age", "gender") and k != name]
        base = np.column_stack([np.ones(len(subjects)), [truth[s][3] for s in subjects], *others])
        for edge in range(values.shape[1]):
            row, y = found[name, edge], values[:, edge]
            assert row["n_subjects"] == len(subjects)
            if np.isnan(y).any():
                assert row["f"] is None
                continue
            (small, r0), (large, r1) = residual(base, y), residual(np.column_stack([base, column]), y)
            assert (row["df_num"], row["df_den"]) == (r1 - r0, len(y) - r1)
            assert row["f"] == pytest.approx((small - large) / (r1 - r0) / (large / (len(y) - r1)), rel=1e-6, abs=1e-9)
