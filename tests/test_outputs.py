"""File round trips, reshaping and invariances of the study outputs."""

import json
import os
import warnings
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from edgewise.plans.specs import StudySpec
from edgewise.plans.sweep import Sweep
from edgewise.sources.atlas import scan_atlas
from tests import fakes

SPEC = StudySpec(strategy=fakes.STRATEGY, atlas=fakes.ATLAS)


def scaled_matrices(spark, factor):
    p, s, m, a, _ = fakes.make_study()
    rows = []
    for path, ts, n, text in m:
        if "correlation" in path:
            vals = [[float(v) for v in line.split("\t")] for line in text.replace("\r\n", "\n").strip("\n").split("\n")]
            if len(vals) == fakes.R and all(len(v) == fakes.R for v in vals):
                arr = np.array(vals)
                arr[0, 1] *= factor
                text = fakes.matrix_text(arr)
        rows.append((path, ts, n, text))
    from edgewise.plans.inputs import StudyInputs
    return StudyInputs(
        participants=spark.createDataFrame(p, fakes.PARTICIPANT_SCHEMA),
        atlas_regions=spark.createDataFrame(a, fakes.ATLAS_SCHEMA),
        sidecar_files=spark.createDataFrame(s, fakes.LISTING_SCHEMA),
        matrix_files=spark.createDataFrame(rows, fakes.LISTING_SCHEMA),
    )


def test_rescaling_an_edge_keeps_standardised_beta_and_p(spark):
    a = {r["edge_id"]: r for r in Sweep(scaled_matrices(spark, 1.0), [SPEC]).results.collect()}
    b = {r["edge_id"]: r for r in Sweep(scaled_matrices(spark, 4.0), [SPEC]).results.collect()}
    assert b[0]["betas"] == pytest.approx(4 * a[0]["betas"], rel=1e-9)
    assert b[0]["stand_betas"] == pytest.approx(a[0]["stand_betas"], rel=1e-9)
    assert b[0]["pvals"] == pytest.approx(a[0]["pvals"], rel=1e-9)
    for e in range(1, 6):
        assert (a[e]["pvals"] is None and b[e]["pvals"] is None) or b[e]["pvals"] == pytest.approx(a[e]["pvals"], rel=1e-12)


def test_late_rewrite_replaces_older_version(spark):
    p, s, m, a, _ = fakes.make_study()
    path, ts, n, text = next(r for r in m if "correlation" in r[0] and r[0].endswith("run-2_feature-Base_atlas-toy4_desc-correlation_matrix.tsv"))
    broken = text[: len(text) // 2]
    m2 = m + [(path, ts + timedelta(days=50), len(broken), broken)]
    from edgewise.sources.matrices import parsed_matrices
    df = parsed_matrices(spark.createDataFrame(m2, fakes.LISTING_SCHEMA), spark.createDataFrame(a, fakes.ATLAS_SCHEMA))
    row = df.where(F.col("path") == path).collect()
    assert len(row) == 1 and row[0]["valid"] is False and row[0]["reason"] == "shape"
    assert json.loads(s[0][3])["FDMean"] >= 0


def test_edge_effect_sizes_match_numpy(spark):
    from edgewise.plans.reports import edge_effect_sizes

    inputs, truth = fakes.make_inputs(spark)
    sweep = Sweep(inputs, [SPEC])
    got = {r["edge_id"]: r for r in edge_effect_sizes(sweep, 0).collect()}
    iu = np.triu_indices(fakes.R, 1)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", RuntimeWarning)  # all-NaN cells of the subject missing a region
        ys = {s: np.nanmean(np.array(t[4])[:, iu[0], iu[1]], axis=0) for s, t in truth.items()}
    for e in range(len(iu[0])):
        a = np.array([ys[s][e] for s, t in truth.items() if t[0] == 1.0])
        b = np.array([ys[s][e] for s, t in truth.items() if t[0] == 0.0])
        a, b = a[~np.isnan(a)], b[~np.isnan(b)]
        pooled = np.sqrt(((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2))
        assert got[e]["cohen_d"] == pytest.approx((a.mean() - b.mean()) / pooled, rel=1e-9)
        assert got[e]["n_cases"] == len(a) and got[e]["n_controls"] == len(b)
