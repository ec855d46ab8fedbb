"""Covariates with expressions, products of factors and inferred column types, against NumPy designs built from the made-up subjects."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgewise.plans.specs import StudySpec, split_factors, split_names
from edgewise.plans.sweep import Sweep
from edgewise.sources.phenotype import numeric_columns
from tests import brute, fakes
from tests.test_study_variants import edge_values, site_of

STUDY = StudySpec(strategy=fakes.STRATEGY, atlas=fakes.ATLAS)


@pytest.fixture(scope="module")
def study(spark):
    """A made-up study of 28 subjects with a body-mass index that one missing-value token interrupts outside the cohort."""
    inputs, truth = fakes.make_inputs(spark, n_case=14, n_control=14)
    label = F.regexp_extract("participant_id", "([0-9]+)$", 1).cast("int")
    bmi = F.when(label > 900, "n/a").otherwise((20 + label % 7 + label / 10).cast("string"))
    code = F.when(label % 2 == 0, "01").otherwise("02")
    return replace(inputs, participants=inputs.participants.withColumn("bmi", bmi).withColumn("code", code)), truth


def fitted(inputs, *specs):
    rows = Sweep(inputs, list(specs)).results.collect()
    return {(r["spec_id"], r["edge_id"]): r for r in rows}


def check(rows, spec_id, truth, subjects, extra):
    """Each edge against a pseudo-inverse fit with the given extra columns."""
    base = [[1.0, truth[s][1], truth[s][3], float(truth[s][2] == "M")] for s in subjects]
    design = np.column_stack([np.array(base), extra, [truth[s][0] for s in subjects]])
    values, compared = edge_values(truth, subjects), 0
    for edge in range(values.shape[1]):
        row = rows[spec_id, edge]
        if np.isnan(values[:, edge]).any():
            assert row["betas"] is None
            continue
        beta, _, t, p, df = brute.ols_contrast(design, values[:, edge], design.shape[1] - 1)
        assert (row["df"], row["betas"], row["t"]) == (df, pytest.approx(beta, rel=1e-6), pytest.approx(t, rel=1e-6))
        compared += 1
    assert compared


def test_products_and_expressions_fit_as_in_numpy(study):
    inputs, truth = study
    subjects, site = list(truth), site_of(inputs)
    number = {s: int(s.removeprefix("sub-")) for s in subjects}
    specs = [
        replace(STUDY, spec_id=1, numerical_covariates=("C(site):age",)),
        replace(STUDY, spec_id=2, categorical_covariates=("site:gender",)),
        replace(STUDY, spec_id=3, numerical_covariates=("ln(bmi)", "power(age, 2)")),
        replace(STUDY, spec_id=4, numerical_covariates=("C(code):mean_fd:bmi",)),
    ]
    rows = fitted(inputs, *specs)
    age, fd = (np.array([truth[s][k] for s in subjects]) for k in (1, 3))
    bmi = np.array([20 + number[s] % 7 + number[s] / 10 for s in subjects])
    at = np.array([[site[s] == name for name in ("siteA", "siteB")] for s in subjects], float)
    woman = np.array([truth[s][2] == "F" for s in subjects], float)[:, None]
    coded = np.array([[number[s] % 2 == k for k in (0, 1)] for s in subjects], float)
    check(rows, 1, truth, subjects, at * age[:, None])
    check(rows, 2, truth, subjects, np.column_stack([at * woman, at * (1 - woman)]))
    check(rows, 3, truth, subjects, np.column_stack([np.log(bmi), age**2]))
    check(rows, 4, truth, subjects, coded * (fd * bmi)[:, None])


def test_unknown_factors_fail_alone(study):
    inputs, _ = study
    sweep = Sweep(inputs, [STUDY, replace(STUDY, spec_id=1, numerical_covariates=("C(nowhere):age",)), replace(STUDY, spec_id=2, numerical_covariates=("ln(site)",))])
    assert sweep.failure_reason(0) is None and "C(nowhere):age" in sweep.failure_reason(1) and "ln(site)" in sweep.failure_reason(2)


def test_covariate_lists_keep_brackets_together():
    assert split_names("power(age, 2), iq ,, concat('a,b', site)") == ("power(age, 2)", "iq", "concat('a,b', site)")
    assert split_names(None) == split_names(" , ") == ()
    assert split_factors("C(site):ln(age::double)") == ("C(site)", "ln(age::double)") and split_factors("age") == ("age",)


def test_columns_of_numbers_are_found_in_one_pass(study):
    inputs, _ = study
    assert numeric_columns(inputs.participants, ["bmi", "code", "age", "site"]) == {"bmi", "code", "age"}
    assert numeric_columns(inputs.participants.limit(0), ["bmi"]) == set()


def test_absorbed_category_fits_as_with_a_term_per_level(study):
    inputs, truth = study
    label = F.regexp_extract("participant_id", "([0-9]+)$", 1).cast("int")
    inputs = replace(inputs, participants=inputs.participants.withColumn("scanner", F.concat(F.lit("s"), (label % 9).cast("string"))))
    subjects, sites = list(truth), site_of(inputs)
    scanner = np.array([[int(s.removeprefix("sub-")) % 9 == k for k in range(1, 9)] for s in subjects], float)
    specs = [replace(STUDY, spec_id=1, categorical_covariates=("scanner",)), replace(STUDY, spec_id=2, categorical_covariates=("scanner", "site"))]
    sweep = Sweep(inputs, [*specs, replace(STUDY, spec_id=3)], absorb_above=5)
    rows = {(r["spec_id"], r["edge_id"]): r for r in sweep.results.collect()}
    assert sweep.absorbed == {1: ("scanner", 9), 2: ("scanner", 9)} and not any("scanner" in name for name in sweep.term_names)
    site = np.array([[sites[s] == "siteB"] for s in subjects], float)
    check(rows, 1, truth, subjects, scanner)
    check(rows, 2, truth, subjects, np.column_stack([scanner, site]))
    check(rows, 3, truth, subjects, scanner[:, :0])
    whole = sweep.with_every_term()
    assert not whole.absorbed and sum("scanner" in name for name in whole.term_names) == 8
