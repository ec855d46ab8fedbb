"""Small made-up study inputs for tests: a 4-region atlas, a handful of subjects and their run files.

All values are invented for the tests.  Correlation values are multiples of 1/64 so that their float32
form is exact and NumPy comparisons do not depend on parsing precision.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import numpy as np

R = 4
ATLAS = "toy4"
STRATEGY = "Base"
T0 = datetime(2026, 1, 1)
# A subject whose every run misses one region, so the edges of that region cannot be tested.
HOLE_SUBJECT = "sub-7"
HOLE_REGION = 2


def atlas_rows(r: int = R, atlas: str = ATLAS):
    return [(atlas, k, str(1000 + k), f"reg.{k}" if k != 2 else "reg.0", None) for k in range(r)]


def matrix_text(m: np.ndarray, crlf: bool = False) -> str:
    def tok(v):
        return "nan" if np.isnan(v) else repr(float(np.float32(v)))
    end = "\r\n" if crlf else "\n"
    return end.join("\t".join(tok(v) for v in row) for row in m) + end


def run_path(subject, strategy, atlas, run, kind, ses="ses-1", task="rest"):
    suffix = "timeseries.json" if kind == "sidecar" else "desc-correlation_matrix.tsv"
    name = f"{subject}_{ses}_task-{task}_run-{run}_feature-{strategy}_atlas-{atlas}_{suffix}"
    return f"/data/derivatives/{subject}/{ses}/func/{name}"


def symmetric(rng, r=R, scale=64):
    a = rng.integers(-40, 40, size=(r, r)) / scale
    m = np.triu(a, 1)
    m = m + m.T
    np.fill_diagonal(m, 1.0)
    return m


def make_study(rng=None, n_case=5, n_control=6, runs=2, atlas=ATLAS):
    """Participants, sidecar and matrix listings of a tiny study with odd rows mixed in.

    Returns (participants, sidecars, matrices, atlas, truth) where truth maps subject -> (is_case, age,
    gender, mean_fd, per-run matrices) for the subjects that should enter the cohort.
    """
    rng = rng or np.random.default_rng(7)
    participants, sidecars, matrices, truth = [], [], [], {}
    subjects = []
    for k in range(n_case + n_control):
        diag = "SCZ" if k < n_case else "CTRL"
        label = f"{k + 1:03d}" if k % 2 else str(k + 1)
        pid = label if k % 3 else f"sub-{label}"
        subj = f"sub-{label}"
        age = float(20 + 3 * k + (k % 4))
        gender = "F" if k % 2 else "M"
        participants.append((pid, diag, gender, str(age), "siteA" if k % 3 else "siteB", str(100 + k), "R"))
        subjects.append((subj, diag, age, gender))
    participants.append(participants[0])  # an exact repeat row
    participants.append(("sub-999", "ctrl", "F", "30", "siteA", "NA", "R"))  # near-miss code
    participants.append(("sub-998", "CTRL", "M", "n/a", "siteA", "", None))  # no files at all
    for subj, diag, age, gender in subjects:
        fds = []
        mats = []
        for run in range(1, runs + 1):
            fd_mean = float(rng.integers(5, 45)) / 100
            fd_max = float(rng.integers(10, 290)) / 100
            fds.append(fd_mean)
            content = json.dumps({"FDMean": fd_mean, "FDMax": fd_max, "Other": [1, 2]})
            for name in (atlas, "other9"):
                sidecars.append((run_path(subj, STRATEGY, name, run, "sidecar"), T0 + timedelta(days=run), len(content), content))
            m = symmetric(rng)
            if run == 2 and subj.endswith("3"):
                m[1, :] = np.nan
                m[:, 1] = np.nan
            if subj == HOLE_SUBJECT:
                m[HOLE_REGION, :] = np.nan
                m[:, HOLE_REGION] = np.nan
            mats.append(m)
            text = matrix_text(m, crlf=subj.endswith("5"))
            matrices.append((run_path(subj, STRATEGY, atlas, run, "matrix"), T0 + timedelta(days=run), len(text), text))
        truth[subj] = (1.0 if diag == "SCZ" else 0.0, age, gender, float(np.mean(fds)), mats)
    # odd files: a repeated listing, a rewrite with a later version, a confounds file, a covariance file
    matrices.append(matrices[0])
    s0 = subjects[0][0]
    newer = symmetric(rng)
    text = matrix_text(newer)
    matrices.append((matrices[0][0], T0 + timedelta(days=40), len(text), text))
    truth[s0][4][0] = newer
    matrices.append((run_path(s0, STRATEGY, atlas, 1, "matrix").replace("correlation", "covariance"), T0, 3, "1\t2\n"))
    sidecars.append((run_path(s0, STRATEGY, atlas, 1, "sidecar").replace(f"_atlas-{atlas}_timeseries", "_desc-confounds_regressors"), T0, 2, "{}"))
    # a subject excluded by motion (one run over the FDMax limit) and one with a bad sidecar
    for subj, content in (("sub-777", json.dumps({"FDMean": 0.1, "FDMax": 3.01})), ("sub-778", '{"FDMean": 0.1, "FDM')):
        participants.append((subj, "CTRL", "M", "40", "siteA", "99", "R"))
        sidecars.append((run_path(subj, STRATEGY, atlas, 1, "sidecar"), T0, len(content), content))
        text = matrix_text(symmetric(rng))
        matrices.append((run_path(subj, STRATEGY, atlas, 1, "matrix"), T0, len(text), text))
    # a subject whose only matrix is truncated (invalid): no_matrix
    participants.append(("sub-779", "SCZ", "F", "41", "siteA", "98", "R"))
    content = json.dumps({"FDMean": 0.1, "FDMax": 1.0})
    sidecars.append((run_path("sub-779", STRATEGY, atlas, 1, "sidecar"), T0, len(content), content))
    text = matrix_text(symmetric(rng))[:-30]
    matrices.append((run_path("sub-779", STRATEGY, atlas, 1, "matrix"), T0, len(text), text))
    return participants, sidecars, matrices, atlas_rows(atlas=atlas), truth


PARTICIPANT_SCHEMA = "participant_id string, diagnosis string, gender string, age string, site string, iq string, handedness string"
LISTING_SCHEMA = "path string, modified_at timestamp, length bigint, content string"
ATLAS_SCHEMA = "atlas string, roi int, code string, label string, network string"


def make_inputs(spark, **kw):
    from edgewise.plans.inputs import StudyInputs

    p, s, m, a, truth = make_study(**kw)
    inputs = StudyInputs(
        participants=spark.createDataFrame(p, PARTICIPANT_SCHEMA),
        atlas_regions=spark.createDataFrame(a, ATLAS_SCHEMA),
        sidecar_files=spark.createDataFrame(s, LISTING_SCHEMA),
        matrix_files=spark.createDataFrame(m, LISTING_SCHEMA),
    )
    return inputs, truth


TABLE_ATLAS = "grid24"
SPEC_ROWS = [
    (1, STRATEGY, TABLE_ATLAS, "SCZ", "CTRL", None, None),
    (2, STRATEGY, TABLE_ATLAS, "SCZ", "CTRL", "site", "iq"),
    (3, STRATEGY, TABLE_ATLAS, "SCZ", "CTRL", None, "no_such_column"),
]


def write_tables(spark, folder, **kw):
    """Write the made-up study as the five parquet tables under folder, its 4-region atlas named like
    the default study's atlas; returns the truth dict."""
    p, s, m, a, truth = make_study(atlas=TABLE_ATLAS, **kw)
    spark.createDataFrame(p, PARTICIPANT_SCHEMA).write.parquet(f"{folder}/participants.parquet")
    spark.createDataFrame(a, ATLAS_SCHEMA).write.parquet(f"{folder}/atlas_regions.parquet")
    spark.createDataFrame(s, LISTING_SCHEMA).write.parquet(f"{folder}/sidecar_files.parquet")
    spark.createDataFrame(m, LISTING_SCHEMA).write.parquet(f"{folder}/matrix_files.parquet")
    spark.createDataFrame(
        SPEC_ROWS, "spec_id bigint, strategy string, atlas string, case_group string, control_group string, "
                   "categorical_covariates string, numerical_covariates string",
    ).write.parquet(f"{folder}/analysis_specs.parquet")
    return truth
