"""Best-fit packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.plans.lineage import materialize

#: How the byte-level BPE vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}

#: Runs of white space that the split pattern could not step back through; the vocabulary's notion of white space.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{10000,}")

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte_bpe", pat_str=pattern, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens=END_OF_TEXT
    )


def token_ids(ranks: bytes, text: str) -> np.ndarray:
    """Ids of a whole text, whatever it holds.

    The split pattern takes a run of white space but for its last character as one part, and the whole run at the end of a text.
    Very long runs are cut out by that rule and encoded as the parts they are.
    """
    encoding, ids, at = _encoding(ranks), [], 0
    for run in _LONG_BLANK.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids.append(encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"))
        ids.append(_encoding(ranks, "(?s).+").encode_to_numpy(text[run.start() : end]))
        at = end
    ids.append(encoding.encode_to_numpy(text[at:], allowed_special="all"))
    return np.concatenate(ids)


def _window(docs: DataFrame, rows: int) -> Column:
    """Number of a stretch of at most `rows` neighbouring rows; the numbers rise with the order of the table.

    From the highest bits on: the number in the name of the part file, the place of the split in the file in units of 4 MB,
    and the stretch within the split.  Tables that aren't read from part files are numbered by partition instead.
    """
    part, split = F.spark_partition_id().cast("long"), F.lit(0).cast("long")
    try:
        docs.select(F.input_file_name())
    except AnalysisException:
        pass  # Rows joined from several tables come from no single file.
    else:
        part = F.coalesce(F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast("long"), part)
        split = F.shiftright(F.greatest(F.input_file_block_start(), F.lit(0)), 22)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.shiftleft(part % (1 << 20), 43) + F.shiftleft(split, 25) + F.floor(row / rows)


def tokenised_pieces(
    docs: DataFrame, ranks_file: str, capacity: int = 2048, separator: int = 0, id_col: str = "doc_id", text_col: str = "text", window_rows: int = 50_000
) -> DataFrame:
    """Tokenise whole documents and cut those longer than `capacity` tokens.

    ranks_file holds a byte-level BPE vocabulary as ranks; the driver reads it and broadcasts it (under
    1 MB).  A document's tokens are its ids and one separator; a null text is only the separator, and very long texts or runs of
    one character are tokenised whole.  A cut document's pieces have `capacity` tokens but for the first, which takes the rest.  Returns one row
    per piece: doc_id, piece, start, length, ids_crc32 (of little-endian unsigned 32-bit ids), and window, which numbers
    stretches of at most window_rows documents in the order of the table.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, text, window in zip(frame["doc_id"], frame["text"], frame["window"], strict=True):
                ids = np.append(token_ids(ranks.value, text or ""), separator).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    out.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), window))
                    start = end
            table = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "window"])
            yield table.astype({"doc_id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), _window(docs, window_rows).alias("window")).mapInPandas(cut, f"{_PIECE}, window long")


def sequence_bound(lengths: np.ndarray, capacity: int) -> float:
    """Lower bound on the sequences that any packing of these lengths needs, before rounding up.

    Dual-feasible functions: for a threshold t, lengths over capacity - t count as whole sequences, those
    under t as nothing, and the others as they are.  The largest bound over all t up to half the capacity holds.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    mass = np.append(0, np.cumsum(count * np.arange(capacity + 1)))
    number = np.append(0, np.cumsum(count))
    t = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - t + 1]
    return float(np.max(large + (mass[capacity - t + 1] - mass[t]) / capacity))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place lengths, longest first, each into the fullest open bin that has room; give bin and offset of each."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if a bin with room r is open
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            with_room[room - length].append(chosen)
            open_rooms |= 1 << (room - length)
    return bins, offsets


def _fill(capacity: int, step: int, last: bool):
    """Packing of one group of pieces, and the choice of the sequences that it gives up."""

    def fill(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        fills = np.bincount(bins, weights=lengths)
        gap = 0 if last else len(fills) - int(sequence_bound(lengths, capacity))
        given_up = np.zeros(len(fills), bool)
        given_up[np.argsort(fills, kind="stable")[: 2 * gap]] = True
        # Bins are opened by falling length; in random order, all parts of a group have the same mix of documents.
        order = np.random.default_rng(int(key[0])).permutation(len(fills))
        sequence = (step << 56) + (int(key[0]) << 24) + order[bins]
        return frame.drop(columns="group").assign(sequence_id=sequence, offset=offsets, open=given_up[bins])

    return fill


def pack(pieces: DataFrame, capacity: int = 2048, group_rows: int = 50_000) -> DataFrame:
    """Pack pieces (doc_id, piece, start, length, ids_crc32) into as few sequences as possible.

    Each window of pieces, if they have that column, is a group; otherwise pieces are dealt evenly into groups of
    about `group_rows`.  Each group is packed by best-fit decreasing.  A lower bound certifies its number of sequences.  By as
    many as a group has more than its bound, it gives up twice that many of its emptiest sequences; their pieces meet those of
    the other groups and are packed again, until one group is left.  Adds sequence_id and offset; every row
    of pieces comes back once.

    Sequence ids follow the order of the windows, so training by rising id keeps the order in which the sources of a table
    were mixed, window by window.  The few sequences that were packed again come last.
    """
    schema = f"{_PIECE}, sequence_id long, offset long, open boolean"
    waiting, done, step = materialize(pieces), [], 0
    while True:
        if "window" in waiting.columns:
            # One row per window: far fewer than documents.
            numbers = materialize(waiting.select("window").distinct().withColumn("group", F.row_number().over(Window.orderBy("window")) - 1))
            groups = max(1, numbers.count())
            dealt = waiting.join(numbers, "window").drop("window")
        else:
            groups = max(1, round(waiting.count() / group_rows))
            dealt = waiting.withColumn("group", F.monotonically_increasing_id() % groups)
        packed = materialize(dealt.groupBy("group").applyInPandas(_fill(capacity, step, groups == 1), schema))
        done.append(packed.where("not open").drop("open"))
        if groups == 1:
            return reduce(DataFrame.union, done)
        waiting, step = packed.where("open").drop("sequence_id", "offset", "open"), step + 1
