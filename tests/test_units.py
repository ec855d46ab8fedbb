import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgewise.functions.naming import subject_label
from edgewise.functions.stats import edge_regions, student_t_two_sided
from edgewise.operators import edges
from edgewise.operators.edges import average_runs, upper_triangle_edges
from edgewise.operators.fdr import fdr_bh, fdr_bh_bucketed, fdr_bh_distributed
from edgewise.operators.motion import motion_qc_filter, subject_mean_fd
from edgewise.sources.matrices import parsed_matrices, run_triangles, scan_matrices
from edgewise.sources.phenotype import scan_phenotype
from edgewise.sources.sidecars import parsed_sidecars
from tests import brute, fakes


def listing(spark, rows):
    return spark.createDataFrame(rows, fakes.LISTING_SCHEMA)


def test_subject_label(spark):
    df = spark.createDataFrame([("01",), ("sub-01",), ("Sub-1",), ("000123",)], "participant_id string")
    got = [r[0] for r in df.select(subject_label("participant_id")).collect()]
    assert got == ["sub-01", "sub-01", "sub-Sub-1", "sub-000123"]


def sidecar_rows(subject, runs, strategy="Base"):
    out = []
    for k, content in enumerate(runs):
        text = content if isinstance(content, str) else json.dumps(content)
        out.append((fakes.run_path(subject, strategy, "toy4", k + 1, "sidecar"), fakes.T0, len(text), text))
    return out


def test_motion_limits_are_strict_and_per_run(spark):
    rows = (
        sidecar_rows("sub-a", [{"FDMean": 0.5, "FDMax": 3.0}, {"FDMean": 0.1, "FDMax": 1.0}])
        + sidecar_rows("sub-b", [{"FDMean": 0.51, "FDMax": 1.0}, {"FDMean": 0.1, "FDMax": 1.0}])
        + sidecar_rows("sub-c", [{"FDMean": 0.1, "FDMax": 1.0}, "{}"])
        + sidecar_rows("sub-d", [{"FDMean": 0.1, "FDMax": 3.5}, {"FDMean": 0.9, "FDMax": 1.0}])
    )
    sc = parsed_sidecars(listing(spark, rows))
    qc = {r["subject"]: (r["passed"], r["reason"]) for r in motion_qc_filter(sc).collect()}
    assert qc == {"sub-a": (True, None), "sub-b": (False, "fd_mean"), "sub-c": (False, "bad_sidecar"), "sub-d": (False, "fd_max")}
    fd = {r["subject"]: r["mean_fd"] for r in subject_mean_fd(sc).collect()}
    assert fd == {"sub-a": pytest.approx(0.3)}


def test_sidecar_statuses(spark):
    # made-up sidecar texts covering each parse outcome
    texts = {
        "ok": '{"FDMean": 0.2, "FDMax": 1.5, "Sources": ["x"]}',
        "empty": "{}",
        "unparseable": '{"FDMean": 0.2, "FDM',
        "missing_key": '{"FDMean": 0.2}',
        "not_finite": '{"FDMean": NaN, "FDMax": 1.0}',
    }
    rows = []
    for k, (status, text) in enumerate(texts.items()):
        rows += sidecar_rows(f"sub-{k}", [text])
    rows.append(("/d/sub-9/sub-9_ses-1_task-rest_run-1_feature-Base_timeseries.json", fakes.T0, 2, "{}"))
    got = {r["subject"]: (r["status"], r["fd_mean"]) for r in parsed_sidecars(listing(spark, rows)).collect()}
    assert {s for s, _ in got.values()} == set(texts)
    assert got["sub-0"] == ("ok", 0.2)
    assert got["sub-4"] == ("not_finite", None)
    assert "sub-9" not in got


def test_names_match_whole(spark):
    rows = sidecar_rows("sub-1", ['{"FDMean": 0.1, "FDMax": 1}']) + sidecar_rows("sub-10", ['{"FDMean": 0.2, "FDMax": 1}'])
    rows += sidecar_rows("sub-1", ['{"FDMean": 0.3, "FDMax": 1}'], strategy="BaseGSR")
    fd = {(r["subject"], r["strategy"]): r["mean_fd"] for r in subject_mean_fd(parsed_sidecars(listing(spark, rows))).collect()}
    assert fd == {("sub-1", "Base"): 0.1, ("sub-10", "Base"): 0.2, ("sub-1", "BaseGSR"): 0.3}


def test_matrix_validation(spark):
    atlas = spark.createDataFrame(fakes.atlas_rows(3, "toy3"), fakes.ATLAS_SCHEMA)
    good = "1.0\t0.5\t-0.25\n0.5\t1.0\tnan\n-0.25\tNaN\t1.0\n"

    def path(s):
        return fakes.run_path(s, "Base", "toy3", 1, "matrix")

    rows = [
        (path("sub-ok"), fakes.T0, 1, good),
        (path("sub-crlf"), fakes.T0, 1, good.replace("\n", "\r\n")),
        (path("sub-nolf"), fakes.T0, 1, good.rstrip("\n")),
        (path("sub-short"), fakes.T0, 1, good[:-8]),
        (path("sub-tok"), fakes.T0, 1, good.replace("0.5", "x0.5", 1)),
        (fakes.run_path("sub-atl", "Base", "none", 1, "matrix"), fakes.T0, 1, good),
    ]
    got = {r["subject"]: (r["valid"], r["reason"], r["n_lines"]) for r in parsed_matrices(listing(spark, rows), atlas).collect()}
    assert got["sub-ok"] == (True, None, 3)
    assert got["sub-crlf"] == (True, None, 3)
    assert got["sub-nolf"] == (True, None, 3)
    assert got["sub-short"][:2] == (False, "shape")
    assert got["sub-tok"][:2] == (False, "token")
    assert got["sub-atl"][:2] == (False, "atlas")
    tri = {r["subject"]: r["values"] for r in run_triangles(listing(spark, rows), atlas).collect()}
    assert tri["sub-ok"] == [0.5, -0.25, None]
    cells = scan_matrices(listing(spark, rows[:1]), atlas).orderBy("i", "j").collect()
    assert len(cells) == 9 and cells[7]["value"] is None and cells[5]["value"] is None


def test_upper_triangle_edge_ids(spark):
    atlas = spark.createDataFrame(fakes.atlas_rows(4, "toy4"), fakes.ATLAS_SCHEMA)
    got = [(r["edge_id"], r["i"], r["j"]) for r in upper_triangle_edges(atlas).orderBy("edge_id").collect()]
    assert got == [(0, 0, 1), (1, 0, 2), (2, 0, 3), (3, 1, 2), (4, 1, 3), (5, 2, 3)]


def test_average_runs_skips_missing(spark):
    tri = spark.createDataFrame(
        [("sub-1", "Base", "toy", [0.2, None]), ("sub-1", "Base", "toy", [None, None]), ("sub-1", "Base", "toy", [0.4, None])],
        "subject string, strategy string, atlas string, values array<float>",
    )
    got = {r["edge_id"]: (r["y"], r["n_values"]) for r in average_runs(tri).collect()}
    assert got[0][0] == pytest.approx(0.3, abs=1e-7) and got[0][1] == 2
    assert got[1] == (None, 0)


def test_t_pvalues(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 2), (2.228139, 10), (None, 5), (3.0, 0)], "t double, df bigint")
    got = [r[0] for r in df.select(student_t_two_sided(F.col("t"), F.col("df"))).collect()]
    assert got[0] == pytest.approx(0.5, abs=1e-9)
    assert got[1] == pytest.approx(0.183503, abs=1e-6)
    assert got[2] == pytest.approx(0.05, abs=1e-6)
    assert got[3] is None and got[4] is None
    tiny = spark.createDataFrame([(40.0, 500)], "t double, df bigint").select(student_t_two_sided(F.col("t"), F.col("df"))).first()[0]
    assert 0 < tiny < 1e-100 and tiny == pytest.approx(brute.t_two_sided(40.0, 500), rel=1e-8)


def test_fdr_bh_example_and_ties(spark):
    p = [0.01, 0.04, 0.04, 0.03, 0.5, None]
    df = spark.createDataFrame([(0, k, v) for k, v in enumerate(p)], "fam int, edge_id int, pvals double")
    got = {r["edge_id"]: r["qval"] for r in fdr_bh(df, ["fam"]).collect()}
    assert [got[k] for k in range(6)][:5] == pytest.approx([0.05, 0.05, 0.05, 0.05, 0.5])
    assert got[5] is None


def test_fdr_bucketed_matches_exact_within_tolerance(spark):
    rng = np.random.default_rng(3)
    rows = []
    for fam in range(3):
        p = np.concatenate([rng.uniform(0, 1, 300), rng.uniform(0, 1e-6, 20), [0.0, 0.2, 0.2, 1.0]])
        rows += [(fam, k, float(v)) for k, v in enumerate(p)] + [(fam, 999, None)]
    df = spark.createDataFrame(rows, "fam int, edge_id int, pvals double")
    exact = {(r["fam"], r["edge_id"]): r["qval"] for r in fdr_bh(df, ["fam"]).collect()}
    approx = fdr_bh_bucketed(df, ["fam"]).collect()
    by_fam = {}
    for r in approx:
        q = exact[(r["fam"], r["edge_id"])]
        if r["pvals"] is None:
            assert r["qval"] is None
            continue
        assert abs(r["qval"] - q) <= 1e-4 * q + 1e-300 and r["qval"] <= 1.0
        by_fam.setdefault(r["fam"], []).append((r["pvals"], r["qval"]))
    for pairs in by_fam.values():
        pairs.sort()
        assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
        assert all(a[1] == b[1] for a, b in zip(pairs, pairs[1:]) if a[0] == b[0])


def test_scan_phenotype_tokens_and_types(spark):
    rows = [("01", "CTRL ", "1", "34", "a", "NA", "R"), ("sub-02", "n/a", "F", "27.5", "", "101", "null"),
            ("03", "SCZ", "M", "NaN", "#N/A", "-1.#IND", "L")]
    df = scan_phenotype(spark.createDataFrame(rows, fakes.PARTICIPANT_SCHEMA)).collect()
    assert df[0]["diagnosis"] == "CTRL " and df[0]["gender"] == "1" and df[0]["iq"] is None and df[0]["age"] == 34.0
    assert df[1]["diagnosis"] is None and df[1]["site"] is None and df[1]["handedness"] is None and df[1]["age"] == 27.5
    assert df[2]["age"] is None and df[2]["site"] is None and df[2]["iq"] is None
    bad = spark.createDataFrame([("01", "CTRL", "F", "thirty", "a", "1", "R")], fakes.PARTICIPANT_SCHEMA)
    with pytest.raises(Exception):
        scan_phenotype(bad).collect()
    with pytest.raises(ValueError):
        scan_phenotype(spark.createDataFrame([("01", "F")], "participant_id string, gender string"))


def test_distributed_bh_is_exact(spark):
    rng = np.random.default_rng(11)
    rows = []
    for fam in range(2):
        p = np.concatenate([rng.uniform(0, 1, 400), rng.uniform(0, 1e-8, 10), [0.0, 0.0, 0.3, 0.3, 0.3, 1.0]])
        rows += [(fam, k, float(v)) for k, v in enumerate(p)] + [(fam, 998, None), (fam, 999, None)]
    df = spark.createDataFrame(rows, "fam int, edge_id int, pvals double")
    exact = {(r["fam"], r["edge_id"]): r["qval"] for r in fdr_bh(df, ["fam"]).collect()}
    dist = {(r["fam"], r["edge_id"]): r["qval"] for r in fdr_bh_distributed(df, ["fam"], bucket_ratio=0.05).collect()}
    assert dist.keys() == exact.keys()
    for k, q in exact.items():
        assert (q is None and dist[k] is None) or dist[k] == pytest.approx(q, rel=1e-12, abs=0)
    small = spark.createDataFrame([(0, k, v) for k, v in enumerate([0.01, 0.04, 0.04, 0.03, 0.5, None])], "fam int, edge_id int, pvals double")
    got = {r["edge_id"]: r["qval"] for r in fdr_bh_distributed(small, ["fam"]).collect()}
    assert [got[k] for k in range(5)] == pytest.approx([0.05, 0.05, 0.05, 0.05, 0.5]) and got[5] is None


def test_strict_parsers(spark):
    """Made-up damaged texts: each must be rejected, not read as something near it."""
    from edgewise.functions.tokens import is_decimal
    from edgewise.sources.sidecars import sidecar_motion

    good = '{"FDMean": 0.1, "FDMax": 1.5}'
    texts = {
        good: "ok", "{'FDMean': 0.1, 'FDMax': 1.5}": "unparseable", good + " tail": "unparseable", good + good: "unparseable",
        f"{good}, {good}": "unparseable", "": "unparseable", "{}": "empty", '{"FDMean": "NaN", "FDMax": 1.5}': "missing_key",
        '{"FDMean": NaN, "FDMax": 1.5}': "not_finite",
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", sidecar_motion(F.col("t"))["status"]).collect()} == texts
    numbers = spark.createDataFrame([("34",), ("34\r",), ("34\n",)], "t string")
    assert [r[0] for r in numbers.select(is_decimal(F.col("t"))).collect()] == [True, False, False]


def test_one_region_atlas_has_no_edges(spark):
    atlas = spark.createDataFrame([("one", 0, "c", "L", None), ("two", 0, "c", "A", None), ("two", 1, "c", "B", None)], "atlas string, roi int, code string, label string, network string")
    assert [tuple(r) for r in upper_triangle_edges(atlas).collect()] == [("two", 0, 0, 1)]


def test_study_files_are_found_whatever_other_parts_their_names_have(spark):
    names = {
        "sub-1_task-rest_feature-Base_atlas-toy4_timeseries.json": ("sub-1", "Base", "toy4", None, None),
        "sub-1_ses-2_task-rest_space-std_feature-Base_atlas-toy4_timeseries.json": ("sub-1", "Base", "toy4", "ses-2", None),
        "sub-10_run-3_feature-BaseGSR_desc-x_timeseries.json": ("sub-10", "BaseGSR", None, None, 3),
        "sub-1_feature-Base_timeseries.json": None,
        "sub-1_task-rest_desc-confounds_regressors.json": None,
        "sub-1_task-rest_feature-Base_atlas-toy4_timeseries.json.bak": None,
    }
    rows = [(f"/d/{name}", fakes.T0, 2, '{"FDMean": 0.1, "FDMax": 1}') for name in names]
    found = {r.path.split("/")[-1]: (r.subject, r.strategy, r.atlas, r.session, r.run) for r in parsed_sidecars(listing(spark, rows)).collect()}
    assert found == {name: parts for name, parts in names.items() if parts}
    assert parsed_sidecars(listing(spark, rows), strategies=["Base"]).count() == 2
    assert parsed_sidecars(listing(spark, rows), catalogued=True).count() == 0


def test_sidecar_keys_count_at_the_top_level_with_their_types(spark):
    contents = {
        "1": ('{"FDMean": 0.1, "FDMax": 0.5, "Old": {"FDMean": "n/a"}}', "ok"),
        "2": ('{"FDMean": "0.1", "FDMax": 0.5}', "missing_key"),
        "3": ('{"FDMean": "NaN", "FDMax": 0.5}', "missing_key"),
        "4": ('{"Old": {"FDMean": 0.1, "FDMax": 0.5}}', "missing_key"),
        "5": ('{"FDMean": NaN, "FDMax": 0.5, "Note": "\\"FDMax\\": \\"x\\""}', "not_finite"),
        "6": ('{"FDMean": true, "FDMax": 1}', "missing_key"),
        "7": ('{"FDMean": 1e-3, "FDMax": 2}', "ok"),
    }
    rows = [(fakes.run_path(f"sub-{k}", "Base", "toy4", 1, "sidecar"), fakes.T0, len(c), c) for k, (c, _) in contents.items()]
    assert {r.subject: r.status for r in parsed_sidecars(listing(spark, rows)).collect()} == {f"sub-{k}": s for k, (_, s) in contents.items()}


def test_edge_numbers_give_their_pair_in_large_atlases(spark):
    for r in (2, 3, 5000, 40_000):
        edges = spark.range(r - 1).select(
            F.col("id").alias("i"), F.explode(F.array((F.col("id") + 1), F.lit(r - 1))).alias("j"), F.lit(r).cast("long").alias("r")
        )
        number = F.col("i") * F.col("r") - (F.col("i") * (F.col("i") + 1) / 2).cast("long") + F.col("j") - F.col("i") - 1
        i, j = edge_regions(number, F.col("r"))
        assert edges.where((i != F.col("i")) | (j != F.col("j"))).count() == 0


def test_tasks_that_unpack_matrices_grow_with_their_cells(spark, monkeypatch):
    monkeypatch.setattr(edges, "CELLS_PER_TASK", 50)
    packed = spark.range(10).selectExpr("concat('s', id) subject", "'Base' strategy", "'a' atlas", "transform(sequence(1, 100), x -> cast(x as float)) values")
    cells = edges.run_cells(packed, block_cells=20)
    assert cells.rdd.getNumPartitions() == 20
    assert cells.count() == 1000
    assert edges.average_runs(packed).where("y = edge_id + 1 and n_values = 1").count() == 1000
