"""Study parameters and the analysis_specs table."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPEC_SCHEMA = T.StructType([
    T.StructField("spec_id", T.LongType(), False),
    T.StructField("strategy", T.StringType(), False),
    T.StructField("atlas", T.StringType(), False),
    T.StructField("case_group", T.StringType(), False),
    T.StructField("control_group", T.StringType(), False),
    T.StructField("categorical_covariates", T.StringType(), True),
    T.StructField("numerical_covariates", T.StringType(), True),
])


def _split_outside_brackets(text: str, separator: str) -> list[str]:
    """Pieces of a text between separators that no bracket or quote encloses; `::` is never a separator."""
    pieces, depth = [""], 0
    for token in re.findall(r"'[^']*'|\"[^\"]*\"|`[^`]*`|::|.", text, re.S):
        depth += (token in "([") - (token in ")]")
        if token == separator and depth == 0:
            pieces.append("")
        else:
            pieces[-1] += token
    return [p.strip() for p in pieces]


def split_names(text: str | None) -> tuple[str, ...]:
    """Comma-separated covariates, trimmed, empty pieces dropped; None means none.  Commas within brackets belong to an expression."""
    return tuple(p for p in _split_outside_brackets(text or "", ",") if p)


def split_factors(covariate: str) -> tuple[str, ...]:
    """Factors of a product term such as `C(site):age`; any other covariate is its own single factor."""
    return tuple(_split_outside_brackets(covariate, ":"))


@dataclass(frozen=True)
class StudySpec:
    """One study: a denoising strategy, an atlas, two groups and covariates.

    The groups are the subjects whose group_column equals case_group or control_group, compared as text.  A
    subset of (column, value) narrows the cohort first.  The model has the base covariates and the extra ones.
    numerical_covariates may be phenotype column names or Spark SQL expressions over phenotype
    columns and mean_fd (for example 'power(age, 2)', 'ln(age)', 'age * mean_fd').  Either list may hold products of
    factors: 'C(site):age' gives every site its own slope of age, 'site:handedness' every combination its own level.  A factor is
    a category when it is written C(column) or names a text column, otherwise a number.
    """

    strategy: str
    atlas: str
    case_group: str = "SCZ"
    control_group: str = "CTRL"
    categorical_covariates: tuple[str, ...] = field(default_factory=tuple)
    numerical_covariates: tuple[str, ...] = field(default_factory=tuple)
    spec_id: int = 0
    categorical_text: str | None = None
    numerical_text: str | None = None
    group_column: str = "diagnosis"
    base_numeric: tuple[str, ...] = ("age", "mean_fd")
    base_categorical: tuple[str, ...] = ("gender",)
    subset: tuple[str, str] | None = None

    @staticmethod
    def from_row(row) -> "StudySpec":
        return StudySpec(
            spec_id=int(row["spec_id"]),
            strategy=row["strategy"],
            atlas=row["atlas"],
            case_group=row["case_group"],
            control_group=row["control_group"],
            categorical_covariates=split_names(row["categorical_covariates"]),
            numerical_covariates=split_names(row["numerical_covariates"]),
            categorical_text=row["categorical_covariates"],
            numerical_text=row["numerical_covariates"],
        )

    def as_row(self) -> tuple:
        """The spec as an analysis_specs row; covariate lists keep the text they were read from."""
        cat = self.categorical_text if self.categorical_text is not None else (",".join(self.categorical_covariates) or None)
        num = self.numerical_text if self.numerical_text is not None else (",".join(self.numerical_covariates) or None)
        return (self.spec_id, self.strategy, self.atlas, self.case_group, self.control_group, cat, num)


def load_specs(analysis_specs: DataFrame) -> list[StudySpec]:
    """The requested studies.  analysis_specs is a small configuration table, one row per study."""
    rows = analysis_specs.select(*SPEC_SCHEMA.fieldNames()).orderBy("spec_id").collect()
    return [StudySpec.from_row(r) for r in rows]


def specs_frame(spark: SparkSession, specs: list[StudySpec]) -> DataFrame:
    """The studies as rows of analysis_specs, with group_column, subset_column and subset_value beside them."""
    schema = T.StructType(SPEC_SCHEMA.fields + [
        T.StructField(c, T.StringType(), True) for c in ("group_column", "subset_column", "subset_value")
    ])
    return spark.createDataFrame([(*s.as_row(), s.group_column, *(s.subset or (None, None))) for s in specs], schema)
