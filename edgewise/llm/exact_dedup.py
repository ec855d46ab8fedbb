"""Exact deduplication by a distributed sort of the texts themselves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.plans.lineage import materialize

#: Leading characters that, with the digest, place a text in the sort order and in the sampled splitters.
HEAD_CHARS = 16


def _sorted_by_content(rows: DataFrame) -> DataFrame:
    """Range-partition and sort rows (row, id, text) so that equal texts are adjacent, largest id first.

    Spark samples the splitters.  They hold the start of the text, its digest and the id, not whole
    texts, and as the id takes part, a text repeated very often spreads over several partitions.  Rows
    with equal digests are ordered by their full text.
    """
    keyed = rows.select("*", F.left("text", F.lit(HEAD_CHARS)).alias("head"), F.sha2(F.encode("text", "UTF-8"), 256).alias("sha"))
    last = F.desc_nulls_last("id")
    return keyed.repartitionByRange("head", "sha", last).sortWithinPartitions("head", "sha", "text", last)


def _mark_runs(columns: list[str], heads_only: bool):
    """Mark runs of equal neighbouring texts in a sorted partition, comparing the full texts.

    Adds to `columns`: part (partition), keep (the run's first id), size, head (first row of the run)
    and edge (the run touches an end of the partition, so that it may go on in the next one).  Texts are
    dropped on the way; only the ids and digests of the last run wait for the next batch.  With heads_only,
    later rows of a run are left out, and size has no meaning.
    """

    def runs(rows: list[pa.Table], heads: list[np.ndarray], first: bool, last: bool) -> Iterator[pa.RecordBatch]:
        table, head = pa.concat_tables(rows), np.concatenate(heads)
        starts = np.flatnonzero(head)
        sizes = np.diff(np.append(starts, len(table)))
        edge = np.zeros(len(table), bool)
        edge[: sizes[0]] |= first
        edge[starts[-1] :] |= last
        added = {
            "part": np.full(len(table), TaskContext.get().partitionId(), np.int32),
            "keep": table.column("id").take(pa.array(np.repeat(starts, sizes))),
            "size": np.repeat(sizes, sizes),
            "head": head,
            "edge": edge,
        }
        for name, values in added.items():
            table = table.append_column(name, values if name == "keep" else pa.array(values))
        yield from table.select([*columns, *added]).to_batches()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous, rows, heads, first = None, [], [], True
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = batch.column("text")
            new = np.ones(len(texts), bool)
            new[0] = texts[0].as_py() != previous
            new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
            previous = texts[-1].as_py()
            table = pa.Table.from_batches([batch]).drop_columns("text")
            if heads_only:
                table, new = table.filter(pa.array(new)), new[new]
            starts = np.flatnonzero(new)
            if len(starts):
                rows, heads = [*rows, table.slice(0, starts[-1])], [*heads, new[: starts[-1]]]
                if sum(map(len, rows)):
                    yield from runs(rows, heads, first, False)
                    first = False
                table, new, rows, heads = table.slice(starts[-1]), new[starts[-1] :], [], []
            rows.append(table)
            heads.append(new)
        if rows:
            yield from runs(rows, heads, first, True)

    return mark


def _input(docs: DataFrame, id_col: str, text_col: str, row) -> DataFrame:
    return docs.select(row, F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


_RUNS = "part int, keep long, size long, head boolean, edge boolean"


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tell for every row which row of its equal texts stays: the one with the largest id.

    Returns doc_id, keep_id, group_size, kept, text_sha256, one row per input row.  A null text counts
    as empty; a null id is smaller than any other.  Of rows that repeat text and id, one is kept.  Runs of
    equal texts that cross a partition's end are joined over one small row per partition end, which is
    broadcast; its size is bounded by the number of partitions.
    """
    rows = _sorted_by_content(_input(docs, id_col, text_col, F.lit(0).alias("row")))
    runs = materialize(rows.select("id", "text", "sha").mapInArrow(_mark_runs(["id", "sha"], False), f"id long, sha string, {_RUNS}"))
    whole = (
        runs.where("edge and head")
        .groupBy(F.col("sha").alias("edge_sha"))
        .agg(F.max("keep").alias("all_keep"), F.sum("size").alias("all_size"), F.max(F.struct("keep", (-F.col("part")).alias("before"))).alias("first"))
    )
    joined = runs.join(F.broadcast(whole), runs["edge"] & (runs["sha"] == whole["edge_sha"]), "left")
    first_part = F.col("first").isNull() | (F.col("part") == -F.col("first.before"))
    return joined.select(
        F.col("id").alias("doc_id"),
        F.coalesce("all_keep", "keep").alias("keep_id"),
        F.coalesce("all_size", "size").alias("group_size"),
        (F.col("head") & first_part).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep of equal texts the row with the largest id, all columns unchanged.

    The sorted rows travel whole, so no join back to the documents is needed; only the first row of each
    run goes on.  Nulls and repeated rows are treated as in duplicate_groups.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = _sorted_by_content(_input(docs, id_col, text_col, row))
    kind = rows.schema["row"].dataType.simpleString()
    heads = materialize(
        rows.select("row", "id", "text", "sha").mapInArrow(_mark_runs(["row", "id", "sha"], True), f"row {kind}, id long, sha string, {_RUNS}")
    )
    best = heads.where("edge").groupBy(F.col("sha").alias("edge_sha")).agg(F.max(F.struct("id", (-F.col("part")).alias("before"))).alias("first"))
    joined = heads.join(F.broadcast(best), heads["edge"] & (heads["sha"] == best["edge_sha"]), "left")
    return joined.where("first is null or part = -first.before").select("row.*")
