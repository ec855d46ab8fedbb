import random

import pytest

from edgewise.llm import runs


def plain_runs(words):
    """Every run by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at:
                length = end + period - at
                if length >= max(24, 3 * period):
                    found.setdefault((at, length), period)
                at = end
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_text(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(0, 300))]
    for _ in range(rng.randint(0, 3) if words else 0):
        start = rng.randrange(len(words))
        period, end = rng.randint(1, (len(words) - start) // 2 + 1), rng.randint(start, len(words))
        for i in range(start, end):
            words[i] = words[start + (i - start) % period]
    return [b"w%d" % w for w in words]


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_those_of_trying_every_period(seed):
    rng = random.Random(seed)
    texts = [made_up_text(rng) for _ in range(8)]
    for words, (starts, lengths, periods, _) in zip(texts, runs._search(texts), strict=True):
        assert [tuple(map(int, r)) for r in zip(starts, lengths, periods, strict=True)] == plain_runs(words)


def test_long_period_inside_highly_periodic_text():
    block = [b"a"] * 130 + [b"b"]
    ((starts, lengths, periods, _),) = runs._search([block * 4])
    assert [tuple(map(int, r)) for r in zip(starts, lengths, periods, strict=True)] == plain_runs(block * 4)


def test_odd_texts_and_columns(spark):
    text = "start " + "one two three " * 9 + "end"
    rows = [(1, text, "x"), (1, text, "x"), (2, None, None), (3, "", "y"), (4, " \t\n", "y"), (None, "a b", "z"), (5, "a b " * 30, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    out = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(docs).collect()]
    assert out[0] == out[1] == (1, [(1, 27, 3)], "start one two three end")
    assert out[2:5] == [(2, [], ""), (3, [], ""), (4, [], "")] and out[5] == (None, [], "a b")
    assert out[6] == (5, [(0, 30, 1)], "a b")
    assert runs.run_summary(docs.limit(0)).count() == 0


def test_summary_takes_the_run_with_most_rounds(spark):
    text = "a b c " * 10 + "x " + "d e " * 15 + "y"
    row = runs.run_summary(spark.createDataFrame([(7, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 31, 30, 2, 15000)


def test_very_long_text(spark):
    text = "p q r s t u v w x y z " * 60_000
    row = runs.run_summary(spark.createDataFrame([(7, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (1, 0, 660_000, 11)
