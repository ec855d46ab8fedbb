"""Periodic runs of words: stretches of a text in which the same few words come round again and again."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Periods up to this many words are found by comparing the text with itself, longer ones from synchronising positions.
SHORT_PERIOD = 8
#: A run repeats its period at least this often and has at least this many words.
LEAST_ROUNDS, LEAST_WORDS = 3, 24
#: Words of several texts that are searched together.
CHUNK_WORDS = 500_000

_HIGHEST = np.uint64(2**64 - 1)
_RUNS = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of fragments from the hashes of their two halves."""
    return _mixed(left * np.uint64(0xA24BAED4963EE407) + right)


def _short_runs(words: np.ndarray) -> np.ndarray:
    """(start, end, period) of every longest stretch with a period of up to SHORT_PERIOD that has LEAST_ROUNDS of it."""
    found = []
    for period in range(1, min(SHORT_PERIOD, len(words) - 1) + 1):
        same = np.concatenate(([False], words[period:] == words[:-period], [False]))
        starts, ends = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        long = ends - starts >= (LEAST_ROUNDS - 1) * period
        found.append(np.column_stack([starts[long], ends[long] + period, np.full(long.sum(), period)]))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def _periodic_positions(runs: np.ndarray, scale: int, size: int) -> np.ndarray:
    """Whether the `scale` words from each position on have a period of at most a third of `scale`."""
    starts, ends, periods = runs.T
    inside = (3 * periods <= scale) & (ends - starts >= scale) & (starts < size)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts[inside], 1)
    np.add.at(change, np.minimum(ends[inside] - scale + 1, size), -1)
    return np.cumsum(change[:-1]) > 0


def _synchronising_positions(hashes: np.ndarray, periodic: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose choice depends only on the next 2 * scale words.

    A position is chosen if the smallest fragment hash within the next scale + 1 positions is at its first or
    last one.  Every stretch of `scale` positions holds a chosen one, except in highly periodic regions.
    """
    ranks = np.where(periodic, _HIGHEST, hashes)
    least, width = ranks, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    size = len(least)
    return np.flatnonzero(((least == ranks[:size]) | (least == ranks[scale : scale + size])) & (least != _HIGHEST))


def _proposals(positions: np.ndarray, contexts: np.ndarray, scale: int, width: int) -> np.ndarray:
    """(period, position) of neighbouring chosen positions with equal contexts of `width` words, at most `width` apart.

    Within a run, equal contexts at least as long as the period lie whole periods apart, so neighbours give the
    smallest period.
    """
    order = np.argsort(contexts, kind="stable")
    first, second = positions[order[:-1]], positions[order[1:]]
    apart = second - first
    good = (contexts[order[:-1]] == contexts[order[1:]]) & (2 * apart >= 3 * scale) & (apart <= width) & (apart > SHORT_PERIOD)
    return np.column_stack([apart[good], first[good]])


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading words two views have in common."""
    size, done, most = 64, 0, min(len(left), len(right))
    while done < most:
        differ = left[done : done + size] != right[done : done + size][: most - done]
        if differ.any():
            return done + int(differ.argmax())
        done, size = min(done + size, most), size * 2
    return most


def _extended(words: np.ndarray, proposals: np.ndarray) -> np.ndarray:
    """The longest stretches with the proposed periods that have LEAST_ROUNDS of them, compared word by word."""
    found, last, end = [], 0, 0
    for period, at in proposals[np.lexsort(proposals.T[::-1])].tolist():
        if period == last and at + period < end:
            continue
        right = _agreement(words[at:-period], words[at + period :])
        left = _agreement(words[:at][::-1], words[: at + period][::-1][: at])
        last, end = period, at + period + right
        if left + right >= (LEAST_ROUNDS - 1) * period:
            found.append((at - left, end, period))
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """(start, length, period) of all runs in texts that lie one after another in `words`, longest text first.

    words holds word numbers; each text is followed by a number of its own, so no run crosses texts.  sizes are
    the texts' word counts without that number.  A run is a stretch with smallest period p that has at least LEAST_WORDS
    words and LEAST_ROUNDS * p, and that no neighbouring word extends.  For periods from 1.5 to 3 times a scale, which
    doubles each time, equal contexts of synchronising positions propose the period; shorter texts drop out as the
    scale grows.  Every proposal is checked word by word.
    """
    ends = np.cumsum(sizes + 1)
    runs = _short_runs(words)
    hashes, scale = _mixed(words.astype(np.uint64)), 1
    while True:
        fitting = int((sizes >= max(LEAST_WORDS, 9 * scale // 2)).sum())
        if not fitting:
            break
        words = words[: ends[fitting - 1]]
        hashes = hashes[: len(words) - scale + 1]
        doubled = _joined(hashes[:-scale], hashes[scale:])
        if 3 * scale > SHORT_PERIOD:
            chosen = _synchronising_positions(hashes, _periodic_positions(runs, scale, len(hashes)), scale)
            wide = chosen[chosen < len(words) - 3 * scale + 1]
            proposed = np.concatenate([
                _proposals(chosen, doubled[chosen], scale, 2 * scale),
                _proposals(wide, _joined(doubled[wide], hashes[wide + 2 * scale]), scale, 3 * scale),
            ])
            runs = np.concatenate([runs, _extended(words, proposed)])
        hashes, scale = doubled, 2 * scale
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    starts, stops, periods = runs[fresh].T
    return np.column_stack([starts, stops - starts, periods])


def _search(texts: list[list[bytes]]) -> list[tuple]:
    """Runs of each text and its words with every run reduced to its first round."""
    out = [((), (), (), b" ".join(words)) for words in texts]
    order = sorted((i for i, words in enumerate(texts) if len(words) >= LEAST_WORDS), key=lambda i: -len(texts[i]))
    if not order:
        return out
    sizes = np.array([len(texts[i]) for i in order])
    numbers: dict[bytes, int] = {}
    known = np.fromiter((numbers.setdefault(w, len(numbers)) for w in chain.from_iterable(texts[i] for i in order)), np.int64, sizes.sum())
    words = np.insert(known, np.cumsum(sizes), len(numbers) + np.arange(len(sizes)))
    runs = find_runs(words, sizes)
    firsts = np.append(0, np.cumsum(sizes + 1))
    owner = np.searchsorted(firsts, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(order) + 1))
    for k in np.unique(owner).tolist():
        starts, lengths, periods = (runs[bounds[k] : bounds[k + 1]] - [firsts[k], 0, 0]).T
        change = np.zeros(sizes[k] + 1, np.int64)
        np.add.at(change, starts + periods, 1)
        np.add.at(change, starts + lengths, -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        text = texts[order[k]]
        out[order[k]] = (starts, lengths, periods, b" ".join([text[i] for i in kept.tolist()]))
    return out


def _runs_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, held, size = [], [], 0
        for text in batch:
            held.append((text or "").encode("utf-8", "replace").split())
            size += len(held[-1])
            if size >= CHUNK_WORDS:
                rows, held, size = rows + _search(held), [], 0
        rows += _search(held)
        columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
        yield pd.DataFrame({
            "starts": list(columns[0]), "lengths": list(columns[1]), "periods": list(columns[2]),
            "collapsed": [c.decode("utf-8") for c in columns[3]],
        })


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All periodic runs of words in every whole text.

    Words are separated by blanks and the controls from TAB to CR.  Returns one row per row of docs: doc_id, runs
    (start, length and period in words, sorted by start, then period) and collapsed, the text's words joined by one blank
    without those that lie in a run after its first round.  A null or empty text has no runs and an empty collapsed
    text; repeated rows are treated alike, and other columns are ignored.
    """
    search = F.pandas_udf(_runs_of, _RUNS)
    found = docs.select(F.col(id_col).alias("doc_id"), search(F.col(text_col)).alias("found"))
    runs = F.transform(
        F.arrays_zip("found.starts", "found.lengths", "found.periods"),
        lambda r: F.struct(r["starts"].alias("start"), r["lengths"].alias("length"), r["periods"].alias("period")),
    )
    return found.select("doc_id", runs.alias("runs"), F.col("found.collapsed").alias("collapsed"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run with most rounds, and SHA-256 digests of the list of runs and of the
    collapsed text.

    Of runs with equally many rounds, the one that starts first counts, then the one with the smaller period;
    without runs these columns are null.
    """
    found = periodic_runs(docs)
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"].cast("double") / r["period"]).alias("rounds"), (-r["start"]).alias("a"), (-r["period"]).alias("b"), r.alias("run")
    ))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, F.lit("\n")).otherwise(F.lit("")))
    best = found.select("*", F.array_max(ranked)["run"].alias("r"))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "r.start", "r.length", "r.period",
        F.expr("1000 * r.length div r.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
