"""Run correlation matrices: validation, cell scans and packed upper triangles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions.naming import MATRIX_SUFFIX
from edgewise.functions.tokens import is_matrix_line, matrix_value
from edgewise.sources.atlas import atlas_sizes
from edgewise.sources.files import latest_parsed, run_files

MATRIX_REASONS = ("atlas", "shape", "token")


def parsed_matrices(
    matrix_files: DataFrame, atlas_regions: DataFrame, pairs=None, values: Column | None = None, catalogued: bool = False
) -> DataFrame:
    """Current run correlation matrices, parsed and checked against their atlas.

    Lines: the text split at LF with a CR just before an LF removed and one empty piece after a final
    LF dropped; fields: a line split at TAB.  reason is 'atlas' when the atlas entity has no regions,
    'shape' unless there are exactly R lines of exactly R fields, 'token' unless every field is a
    decimal number or nan; valid when there is no reason.  `values` is an optional column over rows (the
    fields by line) and n_regions, kept for valid matrices.  The atlas table is fixed-size, so its
    R-per-atlas lookup is broadcast.  Every listed version is parsed where it is read; only the parsed
    columns are shuffled to find each path's latest version.  With `catalogued`, only names with the catalogue's full
    list of parts count.
    """
    sizes = F.broadcast(atlas_sizes(atlas_regions))
    pieces = F.split(F.regexp_replace("content", "\r\n", "\n"), "\n", -1)
    lines = F.when(F.endswith("content", F.lit("\n")), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    df = run_files(matrix_files, MATRIX_SUFFIX, pairs=pairs, catalogued=catalogued).join(sizes, "atlas", "left").withColumn("lines", lines)
    rows = F.transform("lines", lambda line: F.split(line, "\t", -1))
    df = df.withColumn("rows", rows).withColumn("n_lines", F.size("lines").cast("int"))
    r = F.col("n_regions")
    shape_ok = (F.col("n_lines") == r) & F.forall("rows", lambda fields: F.size(fields) == r)
    code = F.when(r.isNull(), 1).when(~shape_ok, 2).when(~F.forall("lines", is_matrix_line), 3)
    df = df.withColumn("code", code)
    kept = ["n_regions", "n_lines", "code"]
    if values is not None:
        df = df.withColumn("values", F.when(F.col("code").isNull(), values))
        kept.append("values")
    latest = latest_parsed(df.select("path", "modified_at", *kept), MATRIX_SUFFIX, kept, catalogued)
    reason = F.get(F.array(*map(F.lit, MATRIX_REASONS)), F.col("code") - 1)
    return latest.withColumn("reason", reason).withColumn("valid", F.col("code").isNull()).drop("code")


def validate_matrix_files(matrix_files: DataFrame, atlas_regions: DataFrame) -> DataFrame:
    """One row per current run matrix: path, atlas, n_lines, valid, reason."""
    return parsed_matrices(matrix_files, atlas_regions, catalogued=True).select("path", "atlas", "n_lines", "valid", "reason")


def scan_matrices(matrix_files: DataFrame, atlas_regions: DataFrame) -> DataFrame:
    """Every cell (diagonal and lower triangle included) of every valid current run matrix."""
    cells = F.transform("rows", lambda fields: F.transform(fields, matrix_value))
    valid = parsed_matrices(matrix_files, atlas_regions, values=cells, catalogued=True).where("valid")
    keys = ["path", "subject", "strategy", "atlas", "run"]
    lines = valid.select(*keys, F.posexplode("values").alias("i", "line"))
    return lines.select(*keys, "i", F.posexplode("line").alias("j", "value"))


def upper_triangle(rows_col: str = "rows", n_col: str = "n_regions"):
    """Float array of the strict upper triangle in row-major (edge_id) order.

    The rows array is consumed once by transform over its first R-1 lines (each line sliced after its
    diagonal), so the parsed text is never re-evaluated per cell.
    """
    r = F.col(n_col)
    tri = F.flatten(
        F.transform(
            F.slice(F.col(rows_col), 1, r - 1),
            lambda row, i: F.transform(F.slice(row, i + 2, r - i - 1), matrix_value),
        )
    )
    return F.when(r >= 2, tri).otherwise(F.array().cast("array<float>"))


def run_triangles(matrix_files: DataFrame, atlas_regions: DataFrame, pairs=None) -> DataFrame:
    """One row per valid current run matrix with its packed upper triangle.

    Packing one row per file keeps the matrix pipeline narrow until the run-averaging aggregate; the
    triangle is about a quarter of the text it came from.
    """
    valid = parsed_matrices(matrix_files, atlas_regions, pairs, upper_triangle()).where("valid")
    return valid.select(
        "path", "subject", "session", "task", "run", "strategy", "atlas", "modified_at", "n_regions", "values",
    )
