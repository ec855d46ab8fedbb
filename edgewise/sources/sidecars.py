"""Run QC sidecars: two motion numbers per run and a parse status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions.naming import SIDECAR_SUFFIX
from edgewise.sources.files import latest_parsed, run_files

# Values keep their JSON types, and only an object's own keys count.
_OBJECTS = "array<map<string, variant>>"
_STRICT = {"allowSingleQuotes": "false"}

SIDECAR_STATUSES = ("ok", "unparseable", "empty", "missing_key", "not_finite")


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def sidecar_motion(content: Column) -> Column:
    """struct(fd_mean, fd_max, status) of a sidecar's text.

    status: 'unparseable' unless the text is a JSON object (bare NaN and Infinity count as numbers),
    'empty' for {}, 'missing_key' when FDMean or FDMax is absent or not a number (a quoted value is text), 'not_finite' when
    either is NaN or infinite, else 'ok'.  The two values are kept only when they are finite numbers.
    """
    # Within brackets, text after the object and a second object make the whole invalid or a longer list.
    listed = F.from_json(F.concat(F.lit("["), content, F.lit("]")), _OBJECTS, _STRICT)
    obj = F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))

    def number(key: str) -> Column:
        value = F.element_at(obj, F.lit(key))
        return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "double"))

    fd_mean, fd_max = number("FDMean"), number("FDMax")
    status = (
        F.when(obj.isNull(), F.lit("unparseable"))
        .when(F.size(obj) == 0, F.lit("empty"))
        .when(fd_mean.isNull() | fd_max.isNull(), F.lit("missing_key"))
        .when(~(_finite(fd_mean) & _finite(fd_max)), F.lit("not_finite"))
        .otherwise(F.lit("ok"))
    )
    return F.struct(
        F.when(_finite(fd_mean), fd_mean).alias("fd_mean"), F.when(_finite(fd_max), fd_max).alias("fd_max"), status.alias("status")
    )


def parsed_sidecars(sidecar_files: DataFrame, strategies=None, catalogued: bool = False) -> DataFrame:
    """Every current run sidecar (optionally of some strategies only) with entities, modified_at and its
    parsed motion record.  With `catalogued`, only names with the catalogue's full list of parts count."""
    listed = run_files(sidecar_files, SIDECAR_SUFFIX, strategies, catalogued=catalogued)
    parsed = listed.select("path", "modified_at", sidecar_motion(F.col("content")).alias("m"))
    names = F.array(*map(F.lit, SIDECAR_STATUSES))
    small = parsed.select("path", "modified_at", "m.fd_mean", "m.fd_max", F.array_position(names, F.col("m.status")).alias("code"))
    return latest_parsed(small, SIDECAR_SUFFIX, ["fd_mean", "fd_max", "code"], catalogued).select(
        "path", "subject", "session", "task", "run", "strategy", "atlas", "modified_at", "fd_mean", "fd_max",
        F.element_at(names, F.col("code").cast("int")).alias("status"),
    )


def scan_qc_sidecars(sidecar_files: DataFrame) -> DataFrame:
    """One row per current run sidecar: entities, fd_mean, fd_max and the parse status."""
    return parsed_sidecars(sidecar_files, catalogued=True).select(
        "path", "subject", "strategy", "atlas", "session", "run", "fd_mean", "fd_max", "status"
    )
