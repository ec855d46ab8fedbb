"""The phenotype sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.tokens import is_decimal, na_to_null

REQUIRED_COLUMNS = ("gender", "age", "diagnosis")
NUMERIC_COLUMNS = ("age", "iq")


def scan_phenotype(participants: DataFrame, numeric_columns: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Typed phenotype rows, one per sheet row (repeats kept).

    Missing-value tokens become NULL in every column, other text is kept unchanged (white space and
    leading zeros included).  The numeric columns become doubles; any other remaining text in them fails
    the job.  Fails at once when gender, age or diagnosis is absent.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in participants.columns]
    if missing:
        raise ValueError(f"phenotype sheet lacks required column(s): {', '.join(missing)}")
    out = []
    for name in participants.columns:
        v = na_to_null(F.col(name).cast("string"))
        if name in numeric_columns:
            v = (
                F.when(v.isNull(), F.lit(None).cast("double"))
                .when(is_decimal(v), v.cast("double"))
                .otherwise(F.raise_error(F.concat(F.lit(f"non-numeric value in column {name}: "), v)).cast("double"))
            )
        out.append(v.alias(name))
    return participants.select(*out)


def numeric_columns(participants: DataFrame, candidates: list[str]) -> set[str]:
    """The candidates whose values are all decimal numbers or missing, with at least one number; found in one pass."""
    if not candidates:
        return set()
    values = {c: na_to_null(F.col(c).cast("string")) for c in candidates}
    row = participants.agg(*[F.coalesce(F.bool_and(is_decimal(v)), F.lit(False)).alias(c) for c, v in values.items()]).first()
    return {c for c in candidates if row[c]}
