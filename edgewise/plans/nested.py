"""Tests of whole blocks of model terms per edge, such as all levels of a category at once."""

from __future__ import annotations

import sys
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions.stats import f_upper_tail
from edgewise.operators.design import nested_basis
from edgewise.operators.fdr import fdr_bh_distributed
from edgewise.operators.ols import EXACT_FIT_TOLERANCE
from edgewise.plans.inputs import StudyInputs
from edgewise.plans.lineage import materialize
from edgewise.plans.specs import StudySpec
from edgewise.plans.sweep import Sweep
from edgewise.sources.matrices import run_triangles
from edgewise.sources.phenotype import numeric_columns


@dataclass(frozen=True)
class Block:
    """Terms that join a study's base model together, by their place in the sweep's term list."""

    spec_id: int
    name: str
    base: tuple[int, ...]
    extra: tuple[int, ...]


def _squares(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v * v)


def block_tests(full: Sweep, blocks: list[Block]) -> DataFrame:
    """(spec_id, block, edge_id, n_subjects, df_num, df_den, f, pvals): what each block adds to its study's base model.

    full holds the studies with the terms of all their blocks; blocks of one study share the base.  f = (fall of the residual sum
    of squares / df_num) / (remaining sum / df_den).  Every subject carries orthonormal coordinates of the base and of each block,
    so all tests of a study come from one aggregation of sums per edge.  f and pvals are NULL when a subject lacks the
    edge, the block adds no rank, no degree of freedom remains or the fit is exact.
    """
    maps, rows = {}, []
    for block in blocks:
        gram = full.grams[block.spec_id]
        base, added = nested_basis(gram, list(block.base), list(block.extra))
        columns = maps.setdefault(block.spec_id, [base])
        first, rise = sum(m.shape[1] for m in columns), added.shape[1]
        columns.append(added)
        n = sum(full.group_counts[block.spec_id])
        rows.append((block.spec_id, block.name, n, base.shape[1], first, rise, n - base.shape[1] - rise))
    loads = [(sid, np.concatenate(columns, axis=1).T.tolist()) for sid, columns in maps.items()]
    width = max(len(load) for _, load in loads)
    spark = full.spark
    table = F.broadcast(spark.createDataFrame(loads, "spec_id bigint, load array<array<double>>"))
    dot = F.transform("load", lambda row: F.aggregate(F.zip_with(row, F.col("xs"), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v))
    coordinates = full.scaled_design.join(table, "spec_id").select("spec_id", "subject", dot.alias("d"))
    coordinates = coordinates.select("spec_id", "subject", *[F.coalesce(F.get("d", F.lit(k)), F.lit(0.0)).alias(f"c_{k}") for k in range(width)])
    coordinates = coordinates.join(F.broadcast(full.specs_df.select("spec_id", "strategy", "atlas")), "spec_id")
    if full.small_enough(sum(map(sum, full.group_counts.values())), 64 + 8 * width):
        coordinates = F.broadcast(coordinates)
    y = F.col("y")
    sums = full.cohort_edges.join(coordinates, ["subject", "strategy", "atlas"]).groupBy("spec_id", "edge_id").agg(
        F.count(y).alias("n"), F.sum(y * y).alias("yy"), *[F.sum(F.col(f"c_{k}") * y).alias(f"s_{k}") for k in range(width)]
    )
    sums = sums.select("spec_id", "edge_id", "n", "yy", F.array(*[f"s_{k}" for k in range(width)]).alias("s"))
    shapes = spark.createDataFrame(
        rows, "spec_id bigint, block string, n_subjects bigint, rank int, first int, df_num bigint, df_den bigint"
    )
    tested = sums.join(F.broadcast(shapes), "spec_id")
    fall = _squares(F.slice("s", F.col("first") + 1, F.col("df_num").cast("int")))
    left = F.col("yy") - _squares(F.slice("s", F.lit(1), F.col("rank"))) - fall
    usable = (F.col("n") == F.col("n_subjects")) & (F.col("df_num") > 0) & (F.col("df_den") > 0) & (left > EXACT_FIT_TOLERANCE * F.col("yy"))
    f = F.when(usable, (fall / F.col("df_num")) / (left / F.col("df_den")))
    out = tested.select("spec_id", "block", "edge_id", "n_subjects", "df_num", "df_den", f.alias("f"))
    return out.withColumn("pvals", f_upper_tail(F.col("f"), F.col("df_num"), F.col("df_den")))


def interaction_sweep(sweep: Sweep) -> DataFrame:
    """Whether the case-control difference of an edge depends on age, gender or another covariate, for every fitted study.

    Each of these moderators adds its products with is_case to the study's model and is tested as a block (block_tests), with
    q-values per study and moderator.  Returns spec_id, moderator, edge_id, df_num, df_den, f, pvals and qval.
    """
    specs, moderators = [], {}
    for spec in sweep.fitted_specs:
        categories = {*spec.base_categorical, *spec.categorical_covariates}
        named = dict.fromkeys([*(c for c in spec.base_numeric if c != "mean_fd"), *spec.base_categorical])
        named |= dict.fromkeys([*spec.categorical_covariates, *spec.numerical_covariates])
        products = {m: f"is_case:C({m})" if m in categories and m in sweep.phenotype.columns else f"is_case:{m}" for m in named}
        moderators[spec.spec_id] = products
        specs.append(replace(spec, numerical_covariates=(*spec.numerical_covariates, *products.values())))
    if not specs:
        empty = "spec_id bigint, moderator string, edge_id int, df_num bigint, df_den bigint, f double, pvals double, qval double"
        return sweep.spark.createDataFrame([], empty)
    full = sweep.related(specs)
    full.absorb_above = sys.maxsize
    full.ledger, full.cohort_edges = sweep.ledger, sweep.cohort_edges
    places, blocks = {name: k for k, name in enumerate(full.term_names)}, []
    for sid, products in moderators.items():
        base = tuple(places[t.name] for t in full.terms[sid] if t.source not in products.values())
        for moderator, product in products.items():
            blocks.append(Block(sid, moderator, base, tuple(places[t.name] for t in full.terms[sid] if t.source == product)))
    tested = materialize(block_tests(full, blocks))
    return fdr_bh_distributed(tested, ["spec_id", "block"]).select(
        "spec_id", F.col("block").alias("moderator"), "edge_id", "df_num", "df_den", "f", "pvals", "qval"
    )


SCAN_SCHEMA = (
    "strategy string, atlas string, column_name string, edge_id int, n_subjects bigint, df_num bigint, df_den bigint, f double, "
    "pvals double, qval double"
)


def phenotype_scan(inputs: StudyInputs) -> DataFrame:
    """Association of every phenotype column with every edge, for each strategy and atlas with valid run matrices.

    All subjects with usable inputs and a known column, age and gender take part, whatever their group.  The model has age,
    gender and mean_fd; the column joins it as a number if all of its values are numbers, otherwise with all its levels at once
    (block_tests).  gender is always a category.  q-values are per strategy, atlas and column.
    """
    spark = inputs.participants.sparkSession
    triangles = materialize(run_triangles(inputs.matrix_files, inputs.atlas_regions))
    pairs = sorted(map(tuple, triangles.select("strategy", "atlas").distinct().collect()))
    columns = [c for c in inputs.participants.columns if c != "participant_id"]
    numbers = numeric_columns(inputs.participants, columns) - {"gender"}
    specs, tested = [], {}
    for place, (strategy, atlas) in enumerate(pairs):
        for column in columns:
            kind = "numerical_covariates" if column in numbers else "categorical_covariates"
            base = tuple(c for c in ("mean_fd", "age") if c != column)
            model = {"base_numeric": base, "base_categorical": tuple({"gender"} - {column}), kind: (column,)}
            specs.append(StudySpec(strategy, atlas, spec_id=len(specs), **model))
            tested[specs[-1].spec_id] = (place, column)
    if not specs:
        return spark.createDataFrame([], SCAN_SCHEMA)
    everyone = Sweep(inputs, [StudySpec(strategy, atlas, spec_id=k) for k, (strategy, atlas) in enumerate(pairs)])
    everyone.triangles = triangles
    full = everyone.related(specs)
    full.absorb_above, everyone.phenotype = sys.maxsize, full.phenotype
    usable = ("included", "not_in_contrast")
    table = spark.createDataFrame([(place, sid, column) for sid, (place, column) in tested.items()], "place bigint, spec_id bigint, column_name string")
    row = [F.col(f"row.{c}").alias(c) for c in full.phenotype_columns]
    known = F.element_at(F.create_map(*[x for c in columns for x in (F.lit(c), F.col(f"row.{c}").isNotNull())]), F.col("column_name"))
    people = everyone.ledger.where(F.col("status").isin(*usable) & F.col("row.age").isNotNull() & F.col("row.gender").isNotNull())
    chosen = people.withColumnRenamed("spec_id", "place").join(F.broadcast(table), "place").where(known)
    full.cohort = materialize(chosen.select("spec_id", "strategy", "atlas", "subject", "participant_id", F.lit(0.0).alias("is_case"), "mean_fd", *row))
    full.cohort_edges = everyone.edges_of(usable)
    places, blocks = {name: k for k, name in enumerate(full.term_names)}, []
    for sid, terms in full.terms.items():
        column = tested[sid][1]
        base = tuple(places[t.name] for t in terms if t.source != column and t.kind != "case")
        blocks.append(Block(sid, column, base, tuple(places[t.name] for t in terms if t.source == column)))
    if not blocks:
        return spark.createDataFrame([], SCAN_SCHEMA)
    scored = fdr_bh_distributed(materialize(block_tests(full, blocks)), ["spec_id"])
    named = scored.join(F.broadcast(full.specs_df.select("spec_id", "strategy", "atlas")), "spec_id").withColumnRenamed("block", "column_name")
    return named.select(*[c.split()[0] for c in SCAN_SCHEMA.split(", ")])
