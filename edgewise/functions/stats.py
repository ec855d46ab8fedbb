"""Scalar statistics kept inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def edge_id(i: Column, j: Column, n_regions: Column) -> Column:
    """Row-major rank of the pair i < j among the R(R-1)/2 upper-triangle pairs, from 0."""
    return (i * n_regions - F.floor(i * (i + 1) / 2) + j - i - 1).cast("int")


def edge_regions(edge: Column, n_regions: Column) -> tuple[Column, Column]:
    """The pair i < j that edge_id numbers.

    i is the largest row whose first edge is at most `edge`, the root of a quadratic equation; doubles hold its terms
    exactly for any atlas of which a matrix can be stored.
    """
    width = (2 * n_regions - 1).cast("double")
    i = F.floor((width - F.sqrt(width * width - 8 * edge.cast("double"))) / 2).cast("long")
    first = i * n_regions - F.floor(i * (i + 1) / 2)
    return i.cast("int"), (edge - first + i + 1).cast("int")


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta, by the commons-math class that ships with Spark, so no Python worker is involved.

    The call throws on NULL input; callers pass safe values and mask the result.
    """
    return F.call_function("java_method", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), x, a, b).cast("double")


def student_t_two_sided(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student t with df degrees of freedom; NULL when t or df is NULL or df <= 0.

    This is the regularised incomplete beta I_x(df/2, 1/2) with x = df / (df + t^2).
    """
    ok = t.isNotNull() & df.isNotNull() & (df > 0)
    dfd = F.when(ok, df.cast("double")).otherwise(F.lit(1.0))
    td = F.when(ok, t.cast("double")).otherwise(F.lit(0.0))
    return F.when(ok, _regularized_beta(dfd / (dfd + td * td), dfd / F.lit(2.0), F.lit(0.5)))


def f_upper_tail(f: Column, df_num: Column, df_den: Column) -> Column:
    """P(F >= f) for the F distribution; NULL when f is NULL or either df is not positive."""
    ok = F.coalesce(f.isNotNull() & (df_num > 0) & (df_den > 0), F.lit(False))
    num, den = (F.when(ok, d.cast("double")).otherwise(F.lit(1.0)) for d in (df_num, df_den))
    value = F.when(ok, f).otherwise(F.lit(0.0))
    return F.when(ok, _regularized_beta(den / (den + num * value), den / F.lit(2.0), num / F.lit(2.0)))


def normal_two_sided(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z; NULL when z is NULL."""
    tail = F.call_function(
        "java_method", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), F.coalesce(F.abs(z), F.lit(0.0)) / F.lit(2.0**0.5)
    )
    return F.when(z.isNotNull(), tail.cast("double"))


def population_sd_or_one(sd: Column) -> Column:
    """A control SD where 0 reads as 1 (so scaling never divides by zero); NULL stays NULL."""
    return F.when(sd == F.lit(0.0), F.lit(1.0)).otherwise(sd)
