"""Quality rules whose cutoffs carry a guaranteed limit on false rejections."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.plans.lineage import materialize

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Measures by which a text can be rejected; larger values are worse.
MEASURES = ("symbol_share", "capital_share", "duplicate_line_share", "repeat_share", "mean_word_chars")
#: One step of slack above the good texts' values, for each measure.
SLACK = (0.1, 0.1, 0.1, 0.1, 1.0)
#: Strictness levels, from lenient to strict: the share of good tuning texts whose values may lie above a
#: cutoff before slack, and the steps of slack added to it.
LEVELS = ((0.0, 2.0), (0.0, 1.0), (0.0, 0.5), (0.001, 0.5), (0.002, 0.5), (0.005, 0.5), (0.01, 0.5))

_STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long"
_LINE_WITH_WORD = re.compile(r"[^ \t\n\v\f\r]")
_MIX = np.random.default_rng(8).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Number of words that lie in a window of `window` words found twice or more, first one included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = np.zeros(n, np.uint64)
    for k in range(window):
        sums += (hashes[k : k + n] ^ (hashes[k : k + n] >> np.uint64(31))) * _MIX[k]
    order = np.argsort(sums, kind="stable")
    equal = sums[order[1:]] == sums[order[:-1]]
    if not equal.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    change = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(repeated)
    np.add.at(change, at, 1)
    np.add.at(change, at + window, -1)
    return int((np.cumsum(change[:-1]) > 0).sum())


def text_stats(text: str | None) -> tuple[int, ...]:
    """Counts of one whole text, in the order of text_statistics; a null text has none of anything."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in text.split("\n") if _LINE_WITH_WORD.search(line)]
    codes = np.frombuffer(raw, np.uint8)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        int(((codes >= 65) & (codes <= 90)).sum()),
    )


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text, with the measures that the rules use.

    Returns doc_id, stratum, text_hash (of text and stratum), the counts and MEASURES, one row per document.  Null and empty texts have
    zero counts; a null stratum is the empty string.
    """

    @F.pandas_udf(_STATS)
    def stats(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in _STATS.split(", ")]
        for texts in batches:
            yield pd.DataFrame([text_stats(t) for t in texts], columns=names, dtype="int64")

    found = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum"), F.xxhash64(text_col, stratum_col).alias("text_hash"), stats(F.col(text_col)).alias("s")
    ).select("doc_id", "stratum", "text_hash", "s.*")
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return found.select(
        "*",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("word_chars", "n_words").alias("mean_word_chars"),
    )


def _binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Exact P(X <= k) of n draws with probability p, from the incomplete beta function in the JVM."""
    beta = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        F.lit(1 - p),
        (n - k).cast("double"),
        (k + 1).cast("double"),
    ).cast("double")
    return F.when(k >= n, 1.0).otherwise(beta)


def certified_cutoffs(stats: DataFrame, labels: DataFrame, max_false_rejection: float = 0.01, risk: float = 0.05) -> DataFrame:
    """Choose each stratum's strictest cutoffs that reject at most a share of its good texts.

    labels holds (doc_id, quality 0/1).  Half of a stratum's good texts propose cutoffs at each strictness
    level, one per measure; the other half tests them.  A level holds if so few of the n held-out good texts
    are rejected that, were the true share above max_false_rejection, this had an exact binomial probability
    of at most risk / groups (Bonferroni).  Levels are tested from lenient to strict up to the first
    that fails, which needs no further correction.  Strata whose held-out good texts are too few to certify any
    level, even if none were rejected, form one group that is tested together; every other stratum is a group
    of its own.  So with probability 1 - risk the limit holds in every group.

    A member of the joint group keeps a limit of its own: its cutoffs are never below those that its own good texts
    propose, and it takes no level that rejects more than max_false_rejection of its own held-out good texts.  Both only
    make cutoffs more lenient, so the joint limit still holds.

    Returns (stratum, cutoffs: array in the order of MEASURES).  Absent are strata without any labelled good text, about
    which nothing can be certified, and strata for which no level holds.  Quantiles come from summaries of bounded size.
    """
    labelled = materialize(
        stats.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id").select(
            "stratum", *MEASURES, (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("tuning")
        )
    )
    sizes = labelled.groupBy("stratum").agg(F.count_if(~F.col("tuning")).alias("n"))
    strata = labelled.agg(F.count_distinct("stratum")).first()[0]
    enough = _binomial_tail(F.col("n"), F.lit(0), max_false_rejection) <= risk / max(strata, 1)
    members = materialize(sizes.select("stratum", F.when(enough, F.concat(F.lit("="), "stratum")).otherwise("").alias("group")))
    good = labelled.join(F.broadcast(members), "stratum")
    below = F.array(*(F.lit(1 - share) for share, _ in LEVELS))
    quantiles = lambda key: good.where("tuning").groupBy(key).agg(*(F.percentile_approx(m, below, 10_000).alias(f"{m}_{key}") for m in MEASURES))
    at = lambda m, i, steps, slack: (F.greatest(F.col(f"{m}_group")[i], F.col(f"{m}_stratum")[i]) + steps * slack)
    slackened = [F.array(*(at(m, i, steps, slack) for i, (_, steps) in enumerate(LEVELS))).alias(f"{m}_at") for m, slack in zip(MEASURES, SLACK, strict=True)]
    proposed = materialize(members.join(quantiles("group"), "group").join(quantiles("stratum"), "stratum", "left").select("stratum", "group", *slackened))

    levels = range(len(LEVELS))
    rejected = [F.count_if(F.greatest(*(F.col(m) > F.col(f"{m}_at")[i] for m in MEASURES))).alias(f"k{i}") for i in levels]
    tested = materialize(good.where("not tuning").drop("group").join(proposed, "stratum").groupBy("stratum", "group").agg(F.count("*").alias("n"), *rejected))
    groups = members.agg(F.count_distinct("group")).first()[0]

    def strictest(holds: Callable[[Column], Column]) -> Column:
        """The last level up to which all levels hold, or -1."""
        passed, level = F.lit(True), F.lit(-1)
        for i in levels:
            passed = passed & holds(F.col(f"k{i}"))
            level = F.when(passed, i).otherwise(level)
        return level

    jointly = tested.groupBy("group").agg(F.sum("n").alias("n"), *(F.sum(f"k{i}").alias(f"k{i}") for i in levels))
    certified = jointly.select("group", strictest(lambda k: _binomial_tail(F.col("n"), k, max_false_rejection) <= risk / max(groups, 1)).alias("joint"))
    alone = tested.select("stratum", strictest(lambda k: k <= max_false_rejection * F.col("n")).alias("own"))
    chosen = proposed.join(certified, "group").join(alone, "stratum", "left").withColumn("level", F.least("joint", "own")).where("level >= 0")
    return materialize(chosen.select("stratum", F.array(*(F.element_at(f"{m}_at", F.col("level") + 1) for m in MEASURES)).alias("cutoffs")))


def quality_verdicts(docs: DataFrame, labels: DataFrame, max_false_rejection: float = 0.01, risk: float = 0.05) -> DataFrame:
    """Judge every document by two fixed rules and by the certified cutoffs of its language, or of the languages with few labels together.

    Returns text_statistics' columns, base_failed (under 20 words, or over 30 % of the words repeated) and
    kept.  Where no cutoff can be certified, only the fixed rules reject.
    """
    stats = materialize(text_statistics(docs))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    cutoffs = certified_cutoffs(stats.where(~base), labels, max_false_rejection, risk)
    over = F.greatest(*(F.col(m) > F.col("cutoffs")[i] for i, m in enumerate(MEASURES)))
    return stats.join(cutoffs, "stratum", "left").select(
        *stats.columns, base.alias("base_failed"), (~base & ~F.coalesce(over, F.lit(False))).alias("kept")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, max_false_rejection: float = 0.01, risk: float = 0.05) -> DataFrame:
    """The documents that quality_verdicts keeps, all columns unchanged.

    Rows with a null doc_id stay.  Rows that share a doc_id are judged each by its own text.
    """
    dropped = quality_verdicts(docs.select("doc_id", "text", "lang"), labels, max_false_rejection, risk).where("not kept")
    gone = dropped.select(F.col("doc_id").alias("id"), "text_hash").distinct()
    return docs.join(gone, (docs["doc_id"] == gone["id"]) & (F.xxhash64(docs["text"], docs["lang"]) == gone["text_hash"]), "left_anti")
