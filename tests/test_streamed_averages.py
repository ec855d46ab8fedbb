"""Averages kept by batches against averages over all files at once, on made-up run matrices."""

from datetime import timedelta

import numpy as np
import pytest

from edgewise.operators.edges import average_runs
from edgewise.sources.matrices import run_triangles
from edgewise.streaming import averages
from tests import fakes


def rows_of(frame):
    return {(r["subject"], r["strategy"], r["atlas"], r["edge_id"]): (r["y"], r["n_values"]) for r in frame.collect()}


def test_batches_give_the_averages_of_all_files(spark, tmp_path):
    rng = np.random.default_rng(5)
    atlas = spark.createDataFrame(fakes.atlas_rows(), fakes.ATLAS_SCHEMA)

    def file(subject, run, day, broken=False, hole=False):
        m = fakes.symmetric(rng)
        if hole:
            m[1, :] = m[:, 1] = np.nan
        text = fakes.matrix_text(m)[: 9 if broken else None]
        return (fakes.run_path(subject, "Base", fakes.ATLAS, run, "matrix"), fakes.T0 + timedelta(days=day), len(text), text)

    first = [file("sub-1", 1, 1), file("sub-1", 2, 1, hole=True), file("sub-2", 1, 1, hole=True), file("sub-3", 1, 1), file("sub-4", 1, 5)]
    batches = [
        [*first, first[0]],
        [file("sub-1", 3, 2), file("sub-2", 1, 3), file("sub-4", 1, 2), file("sub-5", 1, 2, broken=True)],  # a rewrite and a late older version
        [file("sub-3", 1, 4, broken=True), file("sub-5", 1, 4), first[1]],
    ]
    out, seen = str(tmp_path / "averages"), []
    for epoch, batch in enumerate(batches):
        seen += batch
        frame = spark.createDataFrame(batch, fakes.LISTING_SCHEMA)
        for _ in range(2):  # the second time stands for a replay after a stop
            averages.merge_run_batch(frame, epoch, atlas, out, buckets=4)
        wanted = rows_of(average_runs(run_triangles(spark.createDataFrame(seen, fakes.LISTING_SCHEMA), atlas)))
        found = rows_of(averages.read_run_averages(spark, out))
        assert found.keys() == wanted.keys()
        for key, (y, n) in wanted.items():
            assert found[key][1] == n and (found[key][0] is None if y is None else found[key][0] == pytest.approx(y, abs=1e-12))
