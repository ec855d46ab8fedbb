"""Exact and near duplicates against brute force, on small rows made up for the test."""

import hashlib
import random

import pytest

from edgewise.llm import exact_dedup, simhash
from edgewise.llm.components import connected_components

DOCS = "doc_id long, text string, row string, sha string"


def _texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    texts += texts[:10] * 12 + [None, "", " \t\n", "", "word", "two words", "é " * 3000]
    base = rng.choices(words, k=400)
    for i in range(40):
        near = list(base)
        near[i] = "changed"
        texts.append(" ".join(near))
    return [(i, t, "x", None) for i, t in enumerate(texts)]


def test_exact_groups_match_brute_force_across_partitions(spark):
    rows = [*_texts(), (None, "word", "x", None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(docs).collect()}
        kept = exact_dedup.drop_exact_duplicates(docs)
        assert kept.columns == docs.columns
        survivors = sorted(r["doc_id"] for r in kept.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for text, ids in groups.items():
        best = max(i for i in ids if i is not None)
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (best, len(ids), i == best)
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert survivors == sorted(max(i for i in ids if i is not None) for ids in groups.values())


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a", "x", None)] * 30 + [(2, "b", "x", None)], DOCS).repartition(5)
    assert sorted(r["doc_id"] for r in exact_dedup.drop_exact_duplicates(docs).collect()) == [1, 2]
    assert exact_dedup.duplicate_groups(docs).where("kept").count() == 2


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_match_brute_force(spark, max_bits):
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for p in list(prints)[:25]:
        for _ in range(4):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                p ^= 1 << bit
            prints.add(p)
    rows = [(i, simhash._signed(p)) for i, p in enumerate(sorted(prints))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "id long, fingerprint long"), max_bits)
    found = {frozenset(r) for r in links.collect()}
    mask = (1 << 64) - 1
    expected = {frozenset((a, b)) for a, x in rows for b, y in rows if a < b and ((x ^ y) & mask).bit_count() <= max_bits}
    assert found == expected


def test_links_of_a_small_file_are_not_broadcast(spark, tmp_path):
    spark.range(1000).selectExpr("id", "xxhash64(id) fingerprint").write.parquet(str(tmp_path / "prints"))
    links = simhash.fingerprint_links(spark.read.parquet(str(tmp_path / "prints")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_near_groups_match_brute_force(spark):
    rows = _texts()
    docs = spark.createDataFrame(rows, DOCS)
    prints = {i: simhash.fingerprint(t) & (1 << 64) - 1 for i, t, *_ in rows}
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: root(i) for i in prints}
    assert {r["doc_id"]: r["fingerprint"] & (1 << 64) - 1 for r in found} == prints
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {root(i) for i in prints}


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)]
    random.Random(1).shuffle(links)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_dedup.duplicate_groups(empty).count() == 0
    assert exact_dedup.drop_exact_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
