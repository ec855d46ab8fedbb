"""Interleaving sources at target weights with proportionate-fair (Pfair) deadlines."""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.plans.lineage import materialize

#: Documents per bucket when each source's documents are put in order.
BUCKET_ROWS = 2_000


def fair_period(shares: list[int]) -> list[tuple[int, int]]:
    """Schedule one period of sum(shares) slots, in which source s gets shares[s] slots.

    Block i of a source with weight w = share / period is released at slot floor(i / w) and due by
    ceil((i + 1) / w).  Of the released blocks, the one due first takes a slot.  Returns (source, block) by slot.  At
    any slot every source is less than one block from its weight's exact part.
    """
    period = sum(shares)
    releases = sorted((i * period // share, -(-(i + 1) * period // share), s, i) for s, share in enumerate(shares) for i in range(share))
    slots, due, at = [], [], 0
    for slot in range(period):
        while at < len(releases) and releases[at][0] <= slot:
            heapq.heappush(due, releases[at][1:])
            at += 1
        slots.append(heapq.heappop(due)[1:])
    return slots


def target_shares(sizes: dict[str | None, int], power: float = 0.9, period: int = 1000) -> dict[str, int]:
    """Weights in parts of `period`: each source's size to a power under 1, which lifts small sources.

    Every source gets at least one part; rounding goes by largest remainder.
    """
    raised = {s: max(n, 1) ** power for s, n in sizes.items()}
    free = period - len(raised)
    exact = {s: free * r / sum(raised.values()) for s, r in raised.items()}
    parts = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s or ""))[: period - sum(parts.values())]:
        parts[s] += 1
    return parts


def schedule(shares: list[int], blocks: list[int]) -> list[dict]:
    """Slots of all blocks, as a short list of repeated periods.

    In each round every source has as many blocks as its share, or those that it has left, and the round is spread out by
    fair_period.  So whenever a source ends, the others are scheduled anew at their weights among themselves.  Rounds
    with the same numbers of blocks are listed once: first (round), slot (where that round starts), size (slots a
    round), and places, the slot within the round of each source's blocks.
    """
    ends = [divmod(n, share) for n, share in zip(blocks, shares, strict=True)]
    starts = sorted({0, *(full for full, _ in ends), *(full + 1 for full, _ in ends)})
    periods, slot = [], 0
    for first, until in zip(starts, starts[1:], strict=False):
        counts = [share if first < full else rest * (first == full) for share, (full, rest) in zip(shares, ends, strict=True)]
        places: list[list[int]] = [[] for _ in shares]
        for at, (source, _) in enumerate(fair_period(counts)):
            places[source].append(at)
        periods.append({"first": first, "slot": slot, "size": sum(counts), "places": places})
        slot += (until - first) * sum(counts)
    return periods


def _places(spark: SparkSession, periods: list[dict]) -> DataFrame:
    """One row per slot of the listed rounds: rank of the source, first (round), turn (block within the round) and slot."""
    table = F.from_json(F.lit(json.dumps(periods)), "array<struct<first: long, slot: long, size: long, places: array<array<int>>>>")
    rounds = spark.range(1).select(F.inline(table)).select("first", F.col("slot").alias("start"), "size", F.posexplode("places").alias("rank", "turns"))
    return materialize(rounds.select("rank", "first", "start", "size", F.posexplode("turns").alias("turn", "at")))


def mix_sources(
    docs: DataFrame, shares: dict[str, int] | None = None, block_bytes: int = 1 << 16, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", own_weights: int = 250
) -> DataFrame:
    """Give every document its place in a stream that keeps the sources at their target weights.

    Each source's documents, in hash order, are cut into blocks of block_bytes of text; a document belongs to
    the block where it starts.  Blocks take turns as in schedule, so every block has a slot and slots are consecutive.
    shares maps a source to its parts; the default is target_shares of the sources' bytes.  There may be any number of
    sources: by default the own_weights - 1 largest have weights of their own, and all smaller ones are mixed as one group.

    Returns doc_id, source, n_bytes, block, slot, and in_mix: whether the source has a share.  Only sources that
    given shares leave out have no slot.  One row per document, none dropped.  A null source is the
    source ''; null and empty texts have no bytes and join the block of the text before them.
    """
    rows = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.coalesce(F.col(source_col), F.lit("")).alias("source"),
            F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
            F.xxhash64(id_col, text_col).alias("place"),
        )
    )
    totals = materialize(rows.groupBy("source").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n")))
    if shares:
        sizes = {r["source"]: r["bytes"] for r in totals.where(F.col("source").isin(list(shares))).collect()}
        shares = {s: k for s, k in shares.items() if k > 0 and s in sizes}
    else:
        largest = totals.orderBy(F.desc("bytes"), "source").limit(own_weights + 1).collect()
        own = largest if len(largest) <= own_weights else largest[: own_weights - 1]
        sizes = {r["source"]: r["bytes"] for r in own}
        everything = totals.agg(F.sum("bytes")).first()[0] or 0
        if len(own) < len(largest):
            sizes[None] = everything - sum(sizes.values())
        shares = target_shares(sizes)
    names = sorted(shares, key=lambda s: (s is None, s))
    known = [{"source": s, "rank": i, "share": shares[s]} for i, s in enumerate(names) if s is not None]
    weighted = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(known)), "array<struct<source: string, rank: int, share: long>>")))
    ranked = rows.join(F.broadcast(weighted), "source", "left")
    if None in shares:
        ranked = ranked.withColumn("rank", F.coalesce("rank", F.lit(len(names) - 1))).withColumn("share", F.coalesce("share", F.lit(shares[None]).cast("long")))

    # Each source's running size: within a bucket of the hash order, plus the buckets before it.  So no
    # task orders a whole source, however large.
    buckets = max(1, (totals.agg(F.sum("n")).first()[0] or 0) // BUCKET_ROWS)
    dealt = ranked.withColumn("bucket", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * buckets))
    before = "sum(bytes) over (partition by rank order by bucket rows between unbounded preceding and 1 preceding)"
    offsets = dealt.groupBy("rank", "bucket").agg(F.sum("n_bytes").alias("bytes")).select(F.col("rank").alias("r"), F.col("bucket").alias("b"), F.coalesce(F.expr(before), F.lit(0)).alias("offset"))
    within = "sum(n_bytes) over (partition by rank, bucket order by place, doc_id rows between unbounded preceding and current row) - n_bytes"
    placed = dealt.withColumn("within", F.expr(within)).join(offsets, F.col("rank").eqNullSafe(F.col("r")) & (F.col("bucket") == F.col("b")))
    blocks = placed.withColumn("block", F.floor(F.greatest(F.col("offset") + F.col("within") - (F.col("n_bytes") == 0).cast("int"), F.lit(0)) / block_bytes))

    periods = schedule([shares[s] for s in names], [max(1, -(-sizes[s] // block_bytes)) for s in names])
    since = F.array_max(F.filter(F.lit([p["first"] for p in periods] or [0]), lambda first: first <= F.col("round")))
    turns = blocks.withColumn("round", F.floor(F.col("block") / F.col("share"))).withColumn("turn", (F.col("block") % F.col("share")).cast("int")).withColumn("first", since)
    slot = F.col("start") + (F.col("round") - F.col("first")) * F.col("size") + F.col("at")
    return turns.join(_places(docs.sparkSession, periods), ["rank", "first", "turn"], "left").select(
        "doc_id", "source", "n_bytes", "block", slot.alias("slot"), F.col("rank").isNotNull().alias("in_mix")
    )


def keep_in_mix(docs: DataFrame, shares: dict[str, int] | None = None, block_bytes: int = 1 << 16) -> DataFrame:
    """The documents in the order of their slots in mix_sources, all columns unchanged.

    Only documents of sources that given shares leave out are dropped.  Rows without a doc_id come last.
    """
    slots = mix_sources(docs.select("doc_id", "text", "source"), shares, block_bytes).groupBy("doc_id").agg(F.min("slot").alias("slot"))
    placed = docs.select("doc_id", F.struct("*").alias("row")).join(slots, "doc_id", "left")
    return placed.where("slot is not null or doc_id is null").orderBy(F.asc_nulls_last("slot")).select("row.*")
