"""A sweep of case-control studies planned as one Spark job with spec_id in every key.

A single study is a sweep of one spec.  The stages and their data movement:

1. Scans: current versions of run sidecars and run matrices (one shuffle by path each, after the
   file-name filter); matrices are validated and packed into one upper-triangle array per file, which
   is materialised because both the cohort and the fit read it.
2. Cohort: motion QC per (subject, strategy) and valid-matrix counts per (subject, strategy, atlas),
   joined to every phenotype subject of every study (exclusion ledger, materialised: N x specs rows).
3. Design: per-study terms and levels, then per-study moments and p x p Gram matrices.  These three
   small aggregates are the only things collected; pinv and rank are solved on the driver per study.
4. Fit: the cohort's subject weights are joined (broadcast when their measured size allows, shuffled
   otherwise) to the run-averaged edge values, and one aggregation per (spec_id, edge_id) yields every
   statistic; Benjamini-Hochberg runs per study.
"""

from __future__ import annotations

import re
import sys
import warnings
from functools import cached_property, reduce
from operator import mul

import numpy as np
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewise.operators.cohort import exclusion_ledger, matrix_counts, phenotype_subjects
from edgewise.operators.design import Term, build_terms, is_column_name, solve_design
from edgewise.operators.edges import average_runs, with_pairs
from edgewise.operators.fdr import fdr_bh_distributed
from edgewise.operators.motion import FD_MAX_LIMIT, FD_MEAN_LIMIT, motion_by_subject
from edgewise.operators.ols import edge_inference, edge_sums
from edgewise.plans.inputs import StudyInputs
from edgewise.plans.lineage import materialize
from edgewise.plans.specs import StudySpec, specs_frame, split_factors
from edgewise.sources.matrices import run_triangles
from edgewise.sources.phenotype import NUMERIC_COLUMNS, numeric_columns, scan_phenotype
from edgewise.sources.sidecars import parsed_sidecars

# Largest estimated size of the per-subject weight table that is broadcast to the edge aggregation.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# A study's largest category with more levels than this has no term per level: its level means are taken off instead.
ABSORB_ABOVE = 200

FAILURE_SCHEMA = T.StructType([
    T.StructField("spec_id", T.LongType(), False),
    T.StructField("reason", T.StringType(), False),
])


# A factor that counts as a category whatever its values are.
_CATEGORY = re.compile(r"\bC\((\w+)\)")


def _is_product(covariate: str) -> bool:
    return len(split_factors(covariate)) > 1 or bool(_CATEGORY.fullmatch(covariate))


class StudyError(ValueError):
    """A study cannot be fitted; the message says why."""


class Sweep:
    """Every study of `specs` over the same raw inputs, planned together.

    Cohorts, category levels, control SDs, df and the FDR family are computed per study.  A study that
    cannot be fitted is recorded in `failures` and contributes no result rows.
    """

    def __init__(
        self,
        inputs: StudyInputs,
        specs: list[StudySpec],
        fd_max_limit: float = FD_MAX_LIMIT,
        fd_mean_limit: float = FD_MEAN_LIMIT,
        broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
        absorb_above: int = ABSORB_ABOVE,
    ):
        if not specs:
            raise ValueError("a sweep needs at least one study")
        ids = [s.spec_id for s in specs]
        if len(set(ids)) != len(ids):
            raise ValueError("spec ids must be unique")
        self.inputs = inputs
        self.specs = list(specs)
        self.spark = inputs.participants.sparkSession
        self.fd_max_limit = fd_max_limit
        self.fd_mean_limit = fd_mean_limit
        self.broadcast_limit_bytes = broadcast_limit_bytes
        self.absorb_above = absorb_above
        self.static_failures: dict[int, str] = {}

    def with_every_term(self) -> Sweep:
        """This sweep, or an equal one in which no category is absorbed, for tests that need whole designs."""
        if not self.absorbed:
            return self
        other = self.related(self.specs)
        other.absorb_above, other.ledger = sys.maxsize, self.ledger
        return other

    def related(self, specs: list[StudySpec]) -> Sweep:
        """Other studies over the run files that this sweep has already parsed; they may only use its strategies
        and atlases."""
        pairs = {(s.strategy, s.atlas) for s in self.specs}
        if not {(s.strategy, s.atlas) for s in specs} <= pairs:
            raise ValueError("a related sweep needs strategies and atlases of this one")
        other = Sweep(self.inputs, specs, self.fd_max_limit, self.fd_mean_limit, self.broadcast_limit_bytes)
        other.triangles, other.motion = self.triangles, self.motion
        return other

    # ------------------------------------------------------------------ inputs and cohort
    @cached_property
    def specs_df(self) -> DataFrame:
        return specs_frame(self.spark, self.specs)

    @cached_property
    def phenotype(self) -> DataFrame:
        """Typed phenotype rows: age, iq and every other column of numbers that an expression or product uses are numbers.

        A column that groups or narrows a cohort, or serves as a category, keeps its text.
        """
        as_text = {s.group_column for s in self.specs} | {s.subset[0] for s in self.specs if s.subset}
        formulas = []
        for spec in self.specs:
            covariates = [*spec.numerical_covariates, *spec.categorical_covariates]
            as_text |= {*spec.base_categorical, *filter(is_column_name, spec.categorical_covariates)}
            as_text |= {c for text in covariates for c in _CATEGORY.findall(text)}
            formulas += [text for text in covariates if not is_column_name(text)]
        words = set(re.findall(r"\w+", " ".join(formulas)))
        named = [c for c in self.inputs.participants.columns if c in words and c not in {*as_text, *NUMERIC_COLUMNS, "participant_id"}]
        numbers = {*NUMERIC_COLUMNS, *numeric_columns(self.inputs.participants, named)} - as_text
        return scan_phenotype(self.inputs.participants, tuple(numbers))

    @cached_property
    def subjects(self) -> DataFrame:
        return phenotype_subjects(self.phenotype)

    @cached_property
    def sidecars(self) -> DataFrame:
        """Current run sidecars of the sweep's strategies (all atlases), parsed."""
        return parsed_sidecars(self.inputs.sidecar_files, strategies=sorted({s.strategy for s in self.specs}))

    @cached_property
    def motion(self) -> DataFrame:
        return materialize(motion_by_subject(self.sidecars, self.fd_max_limit, self.fd_mean_limit))

    @cached_property
    def triangles(self) -> DataFrame:
        """Valid current run matrices of the sweep's (strategy, atlas) pairs, one packed row per file."""
        pairs = sorted({(s.strategy, s.atlas) for s in self.specs})
        return materialize(run_triangles(self.inputs.matrix_files, self.inputs.atlas_regions, pairs=pairs))

    @cached_property
    def ledger(self) -> DataFrame:
        """(spec_id, subject) exclusion status of every phenotype subject for every study."""
        df = exclusion_ledger(
            self.subjects, self.motion, matrix_counts(self.triangles), self.specs_df,
            [s.spec_id for s in self.specs if not s.subset],
            sorted({s.subset[0] for s in self.specs if s.subset} & set(self.phenotype.columns)),
        )
        return materialize(df)

    @cached_property
    def phenotype_columns(self) -> list[str]:
        return [c for c in self.phenotype.columns if c != "participant_id"]

    @cached_property
    def cohort(self) -> DataFrame:
        """Included subjects per study with their typed phenotype row, mean_fd and is_case."""
        rows = [F.col(f"row.{c}").alias(c) for c in self.phenotype_columns]
        return self.ledger.where(F.col("status") == F.lit("included")).select(
            "spec_id", "strategy", "atlas", "subject", "participant_id", "is_case", "mean_fd", *rows
        )

    # ------------------------------------------------------------------ design
    def _columns_of(self, spec: StudySpec) -> tuple[list[str], list[str], list[str]]:
        """Numbers, categories and products of a study's model, each once."""
        numeric = dict.fromkeys(c for c in [*spec.base_numeric, *spec.numerical_covariates] if not _is_product(c))
        categorical = dict.fromkeys(c for c in [*spec.base_categorical, *spec.categorical_covariates] if not _is_product(c))
        products = dict.fromkeys(c for c in [*spec.numerical_covariates, *spec.categorical_covariates] if _is_product(c))
        return list(numeric), list(categorical), list(products)

    def _factors_of(self, product: str) -> tuple[list[str], list[str]]:
        """Categories and numbers that a product is made of."""
        texts = {c for c, kind in self.phenotype.dtypes if kind == "string"}
        categories, numbers = [], []
        for factor in split_factors(product):
            written = _CATEGORY.fullmatch(factor)
            if written or factor in texts:
                categories.append(written[1] if written else factor)
            else:
                numbers.append(factor)
        return categories, numbers

    def _values_of(self, source: str, kind: str) -> tuple[Column, Column]:
        """Number and category of a model column: a number's category is NULL, a category's number too, and a product has both."""
        no_number, no_category = F.lit(None).cast("double"), F.lit(None).cast("string")
        if kind == "numeric":
            return self._numeric(source), no_category
        if kind == "categorical":
            return no_number, F.col(source).cast("string")
        categories, numbers = self._factors_of(source)
        known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in categories], F.lit(True))
        texts = [F.col(c).cast("string") for c in categories]
        combined = F.to_json(F.array(*texts)) if len(texts) > 1 else F.concat_ws("", *texts)
        return reduce(mul, map(self._numeric, numbers), F.lit(1.0)), F.when(known, combined)

    def _static_check(self, spec: StudySpec) -> str | None:
        if spec.case_group == spec.control_group:
            return "case and control codes are equal"
        if "mean_fd" in self.phenotype.columns:
            return "phenotype already has a column named mean_fd"
        named = [c for c in [*spec.numerical_covariates, *spec.categorical_covariates] if not _is_product(c)]
        if "mean_fd" in spec.categorical_covariates or "mean_fd" in spec.numerical_covariates:
            return "a covariate is named mean_fd"
        chosen = [spec.group_column, *spec.base_categorical, *[c for c in spec.base_numeric if c != "mean_fd"]]
        chosen += [spec.subset[0]] if spec.subset else []
        absent = [c for c in chosen if c not in self.phenotype.columns]
        if absent:
            return f"unknown phenotype column(s): {', '.join(absent)}"
        unknown = [c for c in named if is_column_name(c) and c not in self.phenotype.columns]
        if unknown:
            return f"unknown covariate column(s): {', '.join(unknown)}"
        wrong = [c for c in spec.numerical_covariates if c in named and not is_column_name(c) and not self._can_evaluate(c)]
        wrong += [c for c in spec.categorical_covariates if c in named and not is_column_name(c) and c not in self.phenotype.columns]
        wrong += [c for c in self._columns_of(spec)[2] if not self._can_multiply(c)]
        if wrong:
            return f"covariate(s) that are no column and no expression over numeric columns: {', '.join(wrong)}"
        return None

    def _numeric(self, source: str) -> Column:
        if is_column_name(source):
            return F.col(source).try_cast("double")
        return F.expr(source).try_cast("double")

    def _can_evaluate(self, expression: str) -> bool:
        """Whether an expression uses only mean_fd, is_case and numeric phenotype columns."""
        numeric = [c for c, kind in self.phenotype.dtypes if kind == "double"]
        try:
            known = [F.lit(0.0).alias(c) for c in ("mean_fd", "is_case")]
            self.phenotype.select(*numeric, *known).select(F.expr(expression).cast("double"))
        except (AnalysisException, ParseException):
            return False
        return True

    def _can_multiply(self, product: str) -> bool:
        """Whether all factors of a product are phenotype columns or expressions over numeric ones."""
        categories, numbers = self._factors_of(product)
        return set(categories) <= set(self.phenotype.columns) and all(map(self._can_evaluate, numbers))

    @cached_property
    def checked_specs(self) -> list[StudySpec]:
        out = []
        for spec in self.specs:
            reason = self._static_check(spec)
            if reason:
                self.static_failures[spec.spec_id] = reason
            else:
                out.append(spec)
        return out

    @cached_property
    def model_column_rows(self) -> list[tuple[int, str, str]]:
        """(spec_id, column, kind) of every checked study: age, mean_fd and numeric covariates are
        'numeric', gender and categorical covariates 'categorical', products of factors 'product'.  Configuration-sized."""
        kinds = ("numeric", "categorical", "product")
        return [
            (spec.spec_id, c, kind) for spec in self.checked_specs for kind, names in zip(kinds, self._columns_of(spec), strict=True) for c in names
        ]

    @cached_property
    def model_columns(self) -> DataFrame:
        return self.spark.createDataFrame(self.model_column_rows, "spec_id bigint, column string, kind string")

    def _stacked(self, pairs: list[tuple[str, str]]) -> DataFrame:
        """Cohort rows repeated once per distinct model column of the sweep:
        (spec_id, subject, is_case, column, kind, num, cat).  The column list is the union over studies,
        so the plan does not grow with the number of studies."""
        items = []
        for c, k in pairs:
            number, category = self._values_of(c, k)
            items.append(F.struct(F.lit(c).alias("column"), F.lit(k).alias("kind"), number.alias("num"), category.alias("cat")))
        return self.cohort.select("spec_id", "subject", "is_case", F.explode(F.array(*items)).alias("t")).select(
            "spec_id", "subject", "is_case", "t.*"
        )

    @cached_property
    def raw_terms(self) -> DataFrame:
        """(spec_id, subject, is_case, column, kind, num, cat): each study's model columns per cohort subject."""
        if not self.checked_specs:
            return None
        pairs = sorted({(c, k) for _, c, k in self.model_column_rows}) or [("mean_fd", "numeric")]
        return self._stacked(pairs).join(F.broadcast(self.model_columns), ["spec_id", "column", "kind"])

    @cached_property
    def group_counts(self) -> dict[int, tuple[int, int]]:
        """{spec_id: (n_cases, n_controls)} of included subjects."""
        rows = self.cohort.groupBy("spec_id").agg(
            F.sum("is_case").alias("cases"), F.count(F.lit(1)).alias("n")
        ).collect()
        out = {s.spec_id: (0, 0) for s in self.specs}
        for r in rows:
            out[int(r["spec_id"])] = (int(r["cases"]), int(r["n"]) - int(r["cases"]))
        return out

    @cached_property
    def column_summary(self) -> dict[int, dict]:
        """Per study: levels of each categorical column and missing counts of every model column.

        A study's largest category with more than absorb_above levels is only counted ("absorbed": column and number of levels).
        """
        out: dict[int, dict] = {s.spec_id: {"levels": {}, "missing": {}, "moments": {}, "absorbed": None} for s in self.checked_specs}
        if self.raw_terms is None:
            return out
        rows = (
            self.raw_terms.groupBy("spec_id", "column", "kind", "cat")
            .agg(F.count(F.lit(1)).alias("n"), F.count("num").alias("n_num"),
                 F.avg("num").alias("mean"), F.stddev_pop("num").alias("sd"))
        )
        level = F.when(F.col("kind") == "categorical", F.col("cat"))
        column = Window.partitionBy("spec_id", "column", "kind")
        sized = rows.withColumn("size", F.struct(F.count(level).over(column).alias("n"), F.col("column").alias("column")))
        sized = sized.withColumn("largest", F.max("size").over(Window.partitionBy("spec_id")))
        absorbed = (F.col("size") == F.col("largest")) & (F.col("size.n") > self.absorb_above) & level.isNotNull()
        sized = sized.withColumn("absorbed", absorbed).withColumn("place", F.row_number().over(Window.partitionBy("spec_id", "column", "kind", "absorbed").orderBy("cat")))
        for r in sized.where("not absorbed or place = 1").collect():
            d = out[int(r["spec_id"])]
            if r["absorbed"]:
                d["absorbed"] = (r["column"], r["size"]["n"])
                continue
            if r["kind"] == "numeric":
                missing = int(r["n"]) - int(r["n_num"])
                d["moments"][r["column"]] = (r["mean"], r["sd"])
            elif r["cat"] is None:
                missing = int(r["n"])
            elif r["kind"] == "product":
                missing = int(r["n"]) - int(r["n_num"])
                d["levels"].setdefault(r["column"], []).append(r["cat"])
                d["moments"][r["column"], r["cat"]] = (0.0, ((r["mean"] or 0.0) ** 2 + (r["sd"] or 0.0) ** 2) ** 0.5)
            else:
                d["levels"].setdefault(r["column"], []).append(r["cat"])
                missing = 0
            d["missing"][r["column"]] = d["missing"].get(r["column"], 0) + missing
        return out

    @cached_property
    def absorbed(self) -> dict[int, tuple[str, int]]:
        """Column and number of levels of each study's absorbed category."""
        return {sid: summary["absorbed"] for sid, summary in self.column_summary.items() if summary["absorbed"]}

    @cached_property
    def absorbed_levels(self) -> DataFrame:
        """(spec_id, subject, level) of the studies with an absorbed category."""
        pairs = sorted({(column, "categorical") for column, _ in self.absorbed.values()})
        chosen = self.spark.createDataFrame([(sid, column) for sid, (column, _) in self.absorbed.items()], "spec_id bigint, column string")
        return self._stacked(pairs).join(F.broadcast(chosen), ["spec_id", "column"]).select("spec_id", "subject", F.col("cat").alias("level"))

    @cached_property
    def terms(self) -> dict[int, list[Term]]:
        """Model terms of every study whose cohort has no missing covariate.  A study that lacks a group keeps its design,
        though its case effect is not estimable."""
        out = {}
        for spec in self.checked_specs:
            cases, controls = self.group_counts[spec.spec_id]
            summary = self.column_summary[spec.spec_id]
            if cases + controls == 0:
                self.static_failures[spec.spec_id] = "empty cohort"
                continue
            if cases == 0 or controls == 0:
                which = "case" if cases == 0 else "control"
                self.static_failures[spec.spec_id] = f"no {which} subject in the cohort"
            lacking = sorted(c for c, n in summary["missing"].items() if n > 0)
            if lacking:
                self.static_failures[spec.spec_id] = f"cohort subjects lack {', '.join(lacking)}"
                continue
            numeric, categorical, products = self._columns_of(spec)
            out[spec.spec_id] = build_terms(numeric, summary["levels"], categorical, products)
        return out

    @cached_property
    def term_names(self) -> list[str]:
        """Global term order over all fitted studies."""
        names: list[str] = []
        for terms in self.terms.values():
            for t in terms:
                if t.name not in names:
                    names.append(t.name)
        return names

    @cached_property
    def term_table(self) -> DataFrame:
        """(spec_id, term, column, kind, level, idx): every fitted study's terms other than intercept and
        is_case, with their position in the global term list.  Configuration-sized."""
        names = self.term_names
        rows = []
        for sid, terms in self.terms.items():
            for t in terms:
                if t.kind == "numeric":
                    rows.append((sid, t.name, t.source, "numeric", None, names.index(t.name)))
                elif t.kind in ("level", "product"):
                    kind = "categorical" if t.kind == "level" else "product"
                    rows.append((sid, t.name, t.source, kind, t.level, names.index(t.name)))
        return self.spark.createDataFrame(
            rows, "spec_id bigint, term string, column string, kind string, level string, idx int"
        )

    @cached_property
    def design_long(self) -> DataFrame:
        """(spec_id, subject, term, value): each fitted study's own terms per cohort subject.

        Numeric terms take the column's value, level terms 1 when the subject's category equals the
        level and 0 otherwise, product terms the product of their numbers there; intercept and is_case come straight from the
        cohort."""
        fitted = list(self.terms)
        joined = self.raw_terms.where(F.col("spec_id").isin(fitted)).join(
            F.broadcast(self.term_table), ["spec_id", "column", "kind"]
        )
        at_level = (F.col("cat") == F.col("level")).cast("double")
        value = F.when(F.col("kind") == "numeric", F.col("num")).when(F.col("kind") == "product", at_level * F.col("num")).otherwise(at_level)
        cohort = self.cohort.where(F.col("spec_id").isin(fitted))
        return (
            joined.select("spec_id", "subject", "term", value.alias("value"))
            .unionByName(cohort.select("spec_id", "subject", F.lit("intercept").alias("term"), F.lit(1.0).alias("value")))
            .unionByName(cohort.select("spec_id", "subject", F.lit("is_case").alias("term"), F.col("is_case").alias("value")))
        )

    @cached_property
    def design_wide(self) -> DataFrame:
        """(spec_id, subject, is_case, x): the design row over the global term list (0 for absent terms).

        Each group holds one subject's p terms of one study."""
        names = self.term_names
        index = F.create_map(*[x for k, n in enumerate(names) for x in (F.lit(n), F.lit(k))])
        cohort = self.cohort.where(F.col("spec_id").isin(list(self.terms))).select("spec_id", "subject", "is_case")
        cells = self.design_long.select("spec_id", "subject", F.element_at(index, F.col("term")).alias("k"), "value")
        g = cells.groupBy("spec_id", "subject").agg(F.map_from_entries(F.collect_list(F.struct("k", "value"))).alias("m"))
        x = F.transform(F.sequence(F.lit(0), F.lit(len(names) - 1)), lambda k: F.coalesce(F.element_at(F.col("m"), k), F.lit(0.0)))
        return materialize(g.join(cohort, ["spec_id", "subject"]).select("spec_id", "subject", "is_case", x.alias("x")))

    @cached_property
    def scaling(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Per study: mean and population SD of every numeric term over its cohort, and the typical size of every product term
        (from the same aggregate that finds levels and missing values).  Numeric terms are centred and scaled before
        the Gram matrix; intercept, dummies and is_case are left as they are.  Centring against the
        intercept keeps the contrast and its variance."""
        names = self.term_names
        out = {}
        for sid, terms in self.terms.items():
            mu, sd = np.zeros(len(names)), np.ones(len(names))
            moments = self.column_summary[sid]["moments"]
            for t in terms:
                key = (t.source, t.level) if t.kind == "product" else t.source
                if key in moments:
                    m, s = moments[key]
                    k = names.index(t.name)
                    mu[k] = m if m is not None else 0.0
                    sd[k] = s if (s is not None and s > 0) else 1.0
            out[sid] = (mu, sd)
        return out

    @cached_property
    def scaled_design(self) -> DataFrame:
        rows = [(sid, mu.tolist(), sd.tolist()) for sid, (mu, sd) in self.scaling.items()]
        scale = self.spark.createDataFrame(rows, "spec_id bigint, mu array<double>, sd array<double>")
        xs = F.transform("x", lambda v, k: (v - F.col("mu")[k]) / F.col("sd")[k])
        scaled = self.design_wide.join(F.broadcast(scale), "spec_id").select("spec_id", "subject", "is_case", xs.alias("xs"))
        return self._without_level_means(scaled) if self.absorbed else scaled

    def _without_level_means(self, scaled: DataFrame) -> DataFrame:
        """Design rows less the means of their level of the absorbed category; `level` is NULL in studies without one.

        A model with one term per level gives the same coefficients as one whose columns lack their level means, so
        any number of levels costs no column.
        """
        placed = scaled.join(self.absorbed_levels, ["spec_id", "subject"], "left")
        means = placed.where("level is not null").groupBy("spec_id", "level").agg(
            F.array(*[F.avg(F.get("xs", F.lit(k))) for k in range(len(self.term_names))]).alias("means")
        )
        joined = placed.join(means, ["spec_id", "level"], "left")
        # Rounding leaves a trace where a column is constant within every level, which must count as nothing.
        rest = F.zip_with("xs", "means", lambda x, m: F.when(F.abs(x - m) > 1e-12 * (1 + F.abs(x)), x - m).otherwise(F.lit(0.0)))
        return materialize(joined.select("spec_id", "subject", "is_case", "level", F.coalesce(rest, F.col("xs")).alias("xs")))

    @cached_property
    def grams(self) -> dict[int, np.ndarray]:
        """Per study the p x p products of the scaled design's columns over the global term list."""
        p = len(self.term_names)
        if not self.terms:
            return {}
        # Products of each subject's non-zero terms only: a category of many levels adds one term per subject.
        filled = F.filter(F.transform("xs", lambda v, k: F.struct(k.alias("k"), v.alias("v"))), lambda t: t["v"] != 0)
        products = F.transform(
            "t",
            lambda a, i: F.transform(
                F.slice("t", i + 1, F.size("t")), lambda b: F.struct(a["k"].alias("a"), b["k"].alias("b"), (a["v"] * b["v"]).alias("v"))
            ),
        )
        cells = self.scaled_design.select("spec_id", filled.alias("t")).select("spec_id", F.inline(F.flatten(products)))
        grams = {sid: np.zeros((p, p)) for sid in self.terms}
        for r in cells.groupBy("spec_id", "a", "b").agg(F.sum("v").alias("v")).collect():
            grams[r["spec_id"]][r["a"], r["b"]] = grams[r["spec_id"]][r["b"], r["a"]] = r["v"]
        return grams

    @cached_property
    def solutions(self):
        """Per study (DesignFit, own term indices), solved on the driver from its p x p Gram matrix."""
        if not self.terms:
            return {}
        names, out = self.term_names, {}
        one, case = names.index("intercept"), names.index("is_case")
        for sid, gram in self.grams.items():
            own = [names.index(t.name) for t in self.terms[sid]]
            levels = self.absorbed[sid][1] if sid in self.absorbed else 0
            n = sum(self.group_counts[sid]) if levels else round(gram[one, one])
            out[sid] = (solve_design(gram[np.ix_(own, own)], n, own.index(case), absorbed=levels), own)
        return out

    @cached_property
    def fits(self):
        """Solutions of the studies whose case effect is estimable."""
        out = {}
        for sid, (fit, own) in self.solutions.items():
            if fit.estimable:
                out[sid] = (fit, own)
            else:
                reason = "the case effect is not estimable (is_case is in the span of the covariates)"
                self.static_failures.setdefault(sid, reason)
        return out

    @cached_property
    def n_basis(self) -> int:
        return max([fit.rank for fit, _ in self.fits.values()] + [1])

    @cached_property
    def fitted_specs(self) -> list[StudySpec]:
        fits = self.fits
        return [s for s in self.specs if s.spec_id in fits]

    @cached_property
    def fit_table(self) -> DataFrame:
        rows = [(sid, fit.n, fit.df, fit.rank, fit.g_cc) for sid, (fit, _) in self.fits.items()]
        return self.spark.createDataFrame(rows, "spec_id bigint, n_model bigint, df bigint, rank bigint, g_cc double")

    @cached_property
    def weights(self) -> DataFrame:
        """(spec_id, strategy, atlas, subject, is_case, w, q_0..q_{P-1}) per cohort subject."""
        p, nb = len(self.term_names), self.n_basis
        rows = []
        for sid, (fit, own) in self.fits.items():
            load = np.zeros((1 + nb, p))
            load[0, own] = fit.contrast_row
            for k in range(fit.rank):
                load[1 + k, own] = fit.basis[:, k]
            rows.append((sid, load.tolist()))
        if not rows:
            return None
        loads = self.spark.createDataFrame(rows, "spec_id bigint, load array<array<double>>")
        dot = F.transform(
            "load", lambda row: F.aggregate(F.zip_with(row, F.col("xs"), lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        )
        level = ["level"] if self.absorbed else []
        w = self.scaled_design.join(F.broadcast(loads), "spec_id").select("spec_id", "subject", "is_case", *level, dot.alias("d"))
        w = w.join(F.broadcast(self.specs_df.select("spec_id", "strategy", "atlas")), "spec_id")
        return w.select(
            "spec_id", "strategy", "atlas", "subject", "is_case", *level, F.col("d")[0].alias("w"),
            *[F.col("d")[k + 1].alias(f"q_{k}") for k in range(nb)],
        )

    # ------------------------------------------------------------------ edges
    def small_enough(self, n_rows: int, row_bytes: int) -> bool:
        """Whether a table of that many rows may be broadcast."""
        return n_rows * row_bytes <= self.broadcast_limit_bytes

    def edges_of(self, statuses: tuple[str, ...] = ("included",)) -> DataFrame:
        """Run-averaged edge values (subject, strategy, atlas, edge_id, y, n_values) of the subjects with
        one of the given ledger statuses in some study.

        Their (subject, strategy, atlas) keys filter the packed run matrices before the averaging
        shuffle, so excluded subjects are never averaged.  The key table has at most N x specs rows and
        is broadcast only when that bound is small.
        """
        keys = self.ledger.where(F.col("status").isin(*statuses)).select("subject", "strategy", "atlas").distinct()
        if tuple(statuses) == ("included",):
            n_keys = sum(a + b for a, b in self.group_counts.values())
        else:
            n_keys = self.status_count(statuses)
        if self.small_enough(n_keys, 96):
            keys = F.broadcast(keys)
        tri = self.triangles.join(keys, ["subject", "strategy", "atlas"], "left_semi")
        return average_runs(tri)

    def status_count(self, statuses: tuple[str, ...]) -> int:
        return int(self.ledger.where(F.col("status").isin(*statuses)).count())

    @cached_property
    def cohort_edges(self) -> DataFrame:
        return self.edges_of(("included",))

    @cached_property
    def cohort_stack(self) -> DataFrame:
        """(spec_id, subject, edge_id, y, is_case, ...cohort columns) for every study's cohort, fitted or not."""
        c = self.cohort
        n = sum(a + b for a, b in self.group_counts.values())
        if self.small_enough(n, 256):
            c = F.broadcast(c)
        return self.cohort_edges.join(c, ["subject", "strategy", "atlas"])

    @cached_property
    def control_std(self) -> DataFrame:
        """(spec_id, edge_id, n_controls, control_sd): population SD of y over each study's controls,
        0 read as 1, NULL when no control has a value."""
        ctrl = F.col("is_case") == F.lit(0.0)
        g = self.cohort_stack.groupBy("spec_id", "edge_id").agg(
            F.count(F.when(ctrl, F.col("y"))).alias("n_controls"),
            F.stddev_pop(F.when(ctrl, F.col("y"))).alias("sd"),
        )
        return g.select(
            "spec_id", "edge_id", "n_controls",
            F.when(F.col("n_controls") > 0, F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd"))).alias("control_sd"),
        )

    @cached_property
    def stack(self) -> DataFrame:
        """(spec_id, subject, edge_id, y, is_case, w, q_k...): the long subject-by-edge stack per study."""
        w = self.weights
        n_rows = sum(fit.n for fit, _ in self.fits.values())
        if self.small_enough(n_rows, 64 + 8 * (self.n_basis + 2)):
            w = F.broadcast(w)
        return self.cohort_edges.join(w, ["subject", "strategy", "atlas"])

    @cached_property
    def edge_stats(self) -> DataFrame:
        """Per (spec_id, edge_id): n, df, betas, se, t, pvals, n_controls, control_mean, control_sd, stand_betas."""
        if not self.fits:
            return self.empty_results().select(
                "spec_id", "edge_id", "n", "df", "betas", "se", "n_controls", F.lit(None).cast("double").alias("control_mean"),
                "control_sd", "t", "pvals", "stand_betas",
            )
        if self.absorbed:
            self.cohort_edges = materialize(self.cohort_edges)
        sums = edge_sums(self.stack, self.n_basis, bool(self.absorbed))
        return materialize(edge_inference(sums, self.fit_table, self.n_basis))

    @cached_property
    def results(self) -> DataFrame:
        """Edge statistics with q-values, region indices and labels for every fitted study."""
        if not self.fits:
            return self.empty_results()
        with_q = fdr_bh_distributed(self.edge_stats, ["spec_id"])
        specs = F.broadcast(self.specs_df.select("spec_id", "strategy", "atlas"))
        labelled = with_pairs(with_q.join(specs, "spec_id"), self.inputs.atlas_regions, labels=True)
        return labelled.select(
            "spec_id", "strategy", "atlas", "edge_id", "i", "j", "label_i", "label_j", "n", "df",
            "betas", "se", "t", "pvals", "qval", "n_controls", "control_sd", "stand_betas",
        )

    def empty_results(self) -> DataFrame:
        return Sweep.empty_results_for(self.spark)

    @staticmethod
    def empty_results_for(spark) -> DataFrame:
        schema = (
            "spec_id bigint, strategy string, atlas string, edge_id int, i int, j int, label_i string, "
            "label_j string, n bigint, df bigint, betas double, se double, t double, pvals double, qval double, "
            "n_controls bigint, control_sd double, stand_betas double"
        )
        return spark.createDataFrame([], schema)

    @cached_property
    def missing_covariates(self) -> DataFrame:
        """(spec_id, subject, column_name) for every included subject lacking a model column of its study.

        Required columns are age, gender, mean_fd and every named covariate; a name that is not a
        phenotype column counts as missing for every cohort subject.
        """
        cols = set(self.phenotype.columns) | {"mean_fd"}
        wanted = []
        for spec in self.specs:
            names = [name for kind in self._columns_of(spec) for name in kind]
            wanted += [(spec.spec_id, n) for n in dict.fromkeys(names)]
        table = self.spark.createDataFrame(wanted, "spec_id bigint, column_name string")
        items = []
        for n in sorted({n for _, n in wanted}):
            if is_column_name(n):
                missing = F.col(n).isNull() if n in cols else F.lit(True)
            elif _is_product(n):
                number, category = self._values_of(n, "product") if self._can_multiply(n) else (F.lit(None), F.lit(None))
                missing = number.isNull() | category.isNull()
            else:
                missing = F.expr(n).isNull() if self._can_evaluate(n) else F.lit(True)
            items.append(F.struct(F.lit(n).alias("column_name"), missing.alias("missing")))
        t = self.cohort.select("spec_id", "subject", F.explode(F.array(*items)).alias("t"))
        t = t.select("spec_id", "subject", "t.column_name", "t.missing").join(F.broadcast(table), ["spec_id", "column_name"])
        return t.where("missing").select("spec_id", "subject", "column_name")

    @cached_property
    def failures(self) -> DataFrame:
        """(spec_id, reason) of every study that cannot be fitted."""
        _ = self.fits
        rows = sorted(self.static_failures.items())
        return self.spark.createDataFrame(rows, FAILURE_SCHEMA)

    def failure_reason(self, spec_id: int) -> str | None:
        _ = self.fits
        return self.static_failures.get(spec_id)

    def require_fitted(self, spec_id: int) -> None:
        reason = self.failure_reason(spec_id)
        if reason:
            raise StudyError(reason)

    def warn_absent_groups(self) -> None:
        for spec in self.specs:
            cases, controls = self.group_counts[spec.spec_id]
            if (cases == 0) != (controls == 0):
                which = spec.case_group if cases == 0 else spec.control_group
                warnings.warn(f"study {spec.spec_id}: no subject of group {which!r}", RuntimeWarning, stacklevel=2)
