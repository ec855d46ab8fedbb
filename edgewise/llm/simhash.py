"""Near-duplicate groups by SimHash fingerprints and one-wildcard segment variants."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.components import connected_components
from edgewise.plans.lineage import materialize

BITS = 64
#: Shingle hashes whose bits are counted at a time, which bounds the memory of a very long text.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text as a signed integer.

    A-Z are lower-cased, words are runs of anything but space, tab and the line-break characters, and
    shingles are `shingle_words` words joined by spaces, repeats included.  A shorter text is one
    shingle; a text without words has fingerprint 0.  A bit is 1 if set in over half the XXH64 (seed 42)
    hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _segments(max_bits: int) -> list[int]:
    """Masks of the fewest segments of which one holds at most one of `max_bits` differing bits."""
    count = max_bits // 2 + 1
    edges = [BITS * k // count for k in range(count + 1)]
    return [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >= 1 << (BITS - 1) else x


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints that differ in at most `max_bits` bits.

    prints holds (id, fingerprint), one row per distinct fingerprint.  Of two linked fingerprints one
    segment differs in at most one bit, so they share that segment with the bit taken out.  Each
    fingerprint is indexed under its 64 variants "one segment without one bit"; equal variants meet in an
    equality join whose condition checks the full distance.  Pairs that agree on a whole segment would
    meet under each of its bits, so they count under its lowest bit only.  The join is always a merge join: the variants are
    64 times as many as the stored fingerprints, whose file size Spark would go by when it chooses a broadcast.
    """
    segment_of = {bit: mask for mask in _segments(max_bits) for bit in range(BITS) if mask >> bit & 1}
    masks = F.array(*(F.lit(_signed(segment_of[b] & ~(1 << b))).cast("long") for b in range(BITS)))
    variants = prints.select(
        "id", "fingerprint", F.posexplode(F.transform(masks, lambda m: m.bitwiseAND(F.col("fingerprint")))).alias("bit", "rest")
    )
    whole = F.array(*(F.lit(_signed(segment_of[b])).cast("long") for b in range(BITS)))
    lowest = [min(b for b in range(BITS) if mask >> b & 1) for mask in _segments(max_bits)]
    left, right = variants.alias("l"), variants.alias("r")
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    same_segment = differing.bitwiseAND(whole[F.col("l.bit")]) == 0
    return left.join(
        right.hint("merge"),
        (F.col("l.bit") == F.col("r.bit"))
        & (F.col("l.rest") == F.col("r.rest"))
        & (F.col("l.fingerprint") < F.col("r.fingerprint"))
        & (F.bit_count(differing) <= max_bits)
        & (~same_segment | F.col("l.bit").isin(lowest)),
    ).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints link, directly or over others.

    Returns one row per document: doc_id, fingerprint (signed long), component_id (the smallest doc_id
    of its group, itself included).  Equal fingerprints collapse to one representative before the search, so a
    group of copies of any size costs one row there.  Null and empty texts have fingerprint 0 and link
    like any other.  Rows that repeat a doc_id count as one document; rows with a null doc_id take the
    group's smallest id, or null if the group has none.  Other columns are ignored.
    """

    @F.pandas_udf("long")
    def prints_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    found = materialize(docs.select(F.col(id_col).alias("doc_id"), prints_of(F.col(text_col)).alias("fingerprint")))
    groups = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    members = connected_components(fingerprint_links(groups, max_bits)).hint("merge")
    labels = groups.join(members, groups["id"] == members["node"], "left").select(
        groups["fingerprint"].alias("print"), F.coalesce("component", "id").alias("component_id")
    )
    return found.join(labels.hint("merge"), found["fingerprint"] == labels["print"]).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents with the smallest doc_id of each near-duplicate group, all columns unchanged.
    Rows without a doc_id stay."""
    groups = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits)
    extra = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
