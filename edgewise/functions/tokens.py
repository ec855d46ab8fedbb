"""Text-token rules for the phenotype sheet and the matrix files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing in the phenotype sheet (exact, case-sensitive); the empty string included.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def na_to_null(c: Column) -> Column:
    """NULL for a missing-value token, the text unchanged otherwise."""
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_decimal(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


# One matrix field: a decimal number or nan in any letter case.
_FIELD = r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN])"
# A whole matrix line: fields separated by single TABs.
MATRIX_LINE_PATTERN = "^" + _FIELD + "(\t" + _FIELD + r")*\z"


def is_matrix_line(c: Column) -> Column:
    """Every TAB-separated field of the line is a decimal number or nan (one regex match per line)."""
    return c.rlike(MATRIX_LINE_PATTERN)


def matrix_value(c: Column) -> Column:
    """A matrix field as a 32-bit float, NULL for nan."""
    return F.when(F.lower(c) == F.lit("nan"), F.lit(None).cast("float")).otherwise(c.try_cast("float"))
