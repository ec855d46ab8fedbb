"""Token pieces, packing and source mixing on small rows made up for the test."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edgewise.llm import mixing, packing
from edgewise.llm.jobs import default_ranks_file


def test_pieces_have_the_tokenizer_librarys_ids(spark):
    texts = ["Hello  world's\n\n\tcafé 123", "", None, "日本語 🙂  x", "a <|endoftext|> b", "word " * 90, "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = defaultdict(list)
    for r in packing.tokenised_pieces(docs, default_ranks_file(), capacity=32).orderBy("doc_id", "piece").collect():
        found[r["doc_id"]].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert sum(r["length"] for r in found[i]) == len(ids)
        assert all(r["length"] == 32 for r in found[i][1:])
        for r in found[i]:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())


def test_extreme_texts_have_the_tokenizer_librarys_ids():
    with open(default_ranks_file(), "rb") as f:
        ranks = f.read()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    many = 1_000_000
    for text in (" " * many, "\n" * many, "a" * many, "one" + " " * many + "two", "one" + "\n" * many + "two\r\n" + " \t" * many, "x" + "\xa0" * 20_000 + ".", "\x1c" * 20_000 + "y"):
        assert packing.token_ids(ranks, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_piece_once_near_the_bound(spark):
    rng = random.Random(3)
    rows = [(i, 0, 0, min(100, 1 + int(rng.expovariate(0.04))), i) for i in range(4000)] + [(7, 0, 0, 100, 1)] * 3
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = packing.pack(pieces, capacity=100, group_rows=500).collect()
    assert Counter((r["doc_id"], r["length"]) for r in packed) == Counter((r[0], r[3]) for r in rows)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    bound = packing.sequence_bound(np.array([r[3] for r in rows]), 100)
    assert bound <= len(sequences) <= bound * 1.01 + 2
    assert packing.pack(pieces.limit(0)).count() == 0


def test_bound_counts_pieces_that_cannot_share():
    assert packing.sequence_bound(np.array([60] * 10), 100) == 10
    assert packing.sequence_bound(np.array([50] * 10), 100) == 5
    bins, offsets = packing.best_fit_decreasing(np.array([60, 40, 30, 70]), 100)
    assert bins.max() == 1
    assert offsets.tolist() == [0, 60, 70, 0]


def test_fair_period_stays_within_one_block():
    for shares in ([1], [5, 3, 2], [1, 1, 97, 1], [333, 333, 334], [7] * 9):
        slots, seen = mixing.fair_period(shares), Counter()
        for t, (s, i) in enumerate(slots, 1):
            assert i == seen[s]
            seen[s] += 1
            assert all(abs(seen[k] - t * share / sum(shares)) < 1 for k, share in enumerate(shares))


def test_mix_keeps_sources_at_their_weights(spark):
    rng = random.Random(5)
    rows = [(i, "x" * rng.randint(1, 40), "big" if i % 3 else f"s{i % 4}", "y") for i in range(6000)] + [(9000, None, None, "y"), (9001, "", "big", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block string")
    found = mixing.mix_sources(docs, {"big": 5, "s0": 2, "s1": 2, "s2": 1}, block_bytes=500).collect()
    assert len(found) == len(rows)
    assert {r["in_mix"] for r in found if r["source"] in ("s3", "")} == {False}
    last = min(max(r["slot"] for r in found if r["source"] == s) for s in ("big", "s0", "s1", "s2"))
    sizes = defaultdict(int)
    for r in found:
        if r["slot"] is not None and r["slot"] < last:
            sizes[r["source"]] += r["n_bytes"]
    for s, share in {"big": 0.5, "s0": 0.2, "s1": 0.2, "s2": 0.1}.items():
        assert abs(sizes[s] - share * last * 500) < 500 + 40
    kept = mixing.keep_in_mix(docs, block_bytes=500)
    assert kept.columns == docs.columns
    assert 0.8 * len(rows) < kept.count() <= len(rows)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_orders_every_document_of_an_uneven_corpus(spark):
    rows = [(i, "x" * 50, "big" if i % 10 else f"s{i // 10 % 3}", "y") for i in range(3000)] + [(9000, None, "silent", "y"), (None, None, "big", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")
    found = mixing.mix_sources(docs, block_bytes=500).collect()
    assert {r["slot"] for r in found} >= set(range(max(r["slot"] for r in found)))
    slots = {r["doc_id"]: r["slot"] for r in found}
    kept = mixing.keep_in_mix(docs, block_bytes=500).collect()
    assert Counter(map(tuple, kept)) == Counter(rows)
    order = [slots[r["doc_id"]] for r in kept if r["doc_id"] is not None]
    assert order == sorted(order)
    ends = {s: max(r["slot"] for r in found if r["source"] == s) for s in ("big", "s0")}
    assert ends["s0"] < ends["big"]


def test_schedule_follows_the_weights_within_a_block_when_sources_end():
    shares, blocks = [50, 30, 15, 5], [140, 900, 460, 152]
    periods, order = mixing.schedule(shares, blocks), {}
    for i, period in enumerate(periods):
        until = periods[i + 1]["first"] if i + 1 < len(periods) else period["first"] + 1
        for turn in range(period["first"], until):
            for source, places in enumerate(period["places"]):
                order.update({period["slot"] + (turn - period["first"]) * period["size"] + at: source for at in places})
    assert sorted(order) == list(range(sum(blocks)))
    assert Counter(order.values()) == dict(enumerate(blocks))
    # Rounds 0 and 1 hold all sources, round 2 the last blocks of the first one, and the later rounds only the others.
    for start, end, left in ((0, 200, [0, 1, 2, 3]), (290, 290 + 27 * 50, [1, 2, 3])):
        seen = Counter()
        for t in range(1, end - start + 1):
            seen[order[start + t - 1]] += 1
            assert all(abs(seen[s] - t * shares[s] / sum(shares[k] for k in left)) < 1 for s in left)


def test_mix_of_thousands_of_sources(spark):
    rows = [(i, "x" * 40, f"site{i % 5000}" if i % 3 else "big") for i in range(15_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, block_bytes=400).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(15_000))
    assert all(r["in_mix"] for r in found)
    assert {r["slot"] for r in found} == set(range(max(r["slot"] for r in found) + 1))


def test_sequences_follow_the_mix_window_by_window(spark, tmp_path):
    rng = random.Random(11)
    rows = [(i, "word " * rng.randint(5, 60), "big" if i % 4 else "small") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.keep_in_mix(docs, {"big": 1, "small": 1}, block_bytes=2000)
    mixed.repartitionByRange(4, F.monotonically_increasing_id()).sortWithinPartitions(F.monotonically_increasing_id()).write.parquet(str(tmp_path / "mixed"))
    pieces = packing.tokenised_pieces(spark.read.parquet(str(tmp_path / "mixed")), default_ranks_file(), capacity=256, window_rows=400)
    packed = packing.pack(pieces, capacity=256).collect()
    assert sorted(r["doc_id"] for r in packed) == list(range(6000))
    tokens = Counter()
    for r in sorted(packed, key=lambda r: r["sequence_id"]):
        tokens["small" if r["doc_id"] % 4 == 0 else "big"] += r["length"]
        # The small source is used up after about half of all tokens; until then both have equal parts.
        if 20_000 < tokens.total() < 80_000:
            assert abs(tokens["small"] / tokens.total() - 0.5) < 0.1
