"""Model terms of a study and the small p-by-p solve behind the per-edge fits.

The design of every study is X = [intercept, age, mean_fd, numeric covariates, dummies of gender and
categorical covariates, is_case].  All studies of a sweep share one global term list; a term a study
does not use is an all-zero column for it, which the rank handling absorbs.  Only the p-by-p Gram matrix
of each study reaches the driver; what goes back to the executors is one small row of loadings per
study.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

# Eigenvalues of the Gram matrix of the centred and scaled design below this fraction of the largest
# count as zero (a singular-value ratio of 1e-5): exact collinearity shows up near 1e-16.
RANK_TOLERANCE = 1e-10

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def is_column_name(text: str) -> bool:
    return bool(_IDENTIFIER.match(text))


@dataclass(frozen=True)
class Term:
    """One design column.  kind: intercept, numeric, level, product, case.  source: the phenotype column or
    expression it is computed from; level: the category a level term indicates, or the combination of categories for
    which a product term holds the product of its numbers."""

    name: str
    kind: str
    source: str | None = None
    level: str | None = None


@dataclass(frozen=True)
class DesignFit:
    """Per-study solution: rank, residual df, the contrast's diagonal entry of pinv(X'X), the contrast
    row of pinv(X'X) and an orthonormalising map of the design's column space, both over scaled terms.  rank
    leaves out the levels of an absorbed category, df does not."""

    n: int
    rank: int
    df: int
    estimable: bool
    g_cc: float
    contrast_row: np.ndarray
    basis: np.ndarray


def build_terms(
    numeric: list[str], levels: dict[str, list[str]], categorical: list[str], products: list[str] | tuple[str, ...] = ()
) -> list[Term]:
    """Terms in model order; a term named twice appears once.

    numeric: age, mean_fd, then extra numeric covariates (names or expressions).  categorical: gender,
    then extra categorical covariates; each contributes one term '<column>=<level>' per level except the
    first in code-point order.  products have one term per combination of categories that occurs, the first included; what
    they share with other terms lowers the rank, not the fit.  Levels come from the cohort subjects only.
    """
    terms: list[Term] = [Term("intercept", "intercept")]
    seen = {"intercept", "is_case"}
    for src in numeric:
        if src not in seen:
            seen.add(src)
            terms.append(Term(src, "numeric", src))
    for col in categorical:
        for lv in sorted(levels.get(col, []))[1:]:
            name = f"{col}={lv}"
            if name not in seen:
                seen.add(name)
                terms.append(Term(name, "level", col, lv))
    for src in dict.fromkeys(products):
        terms += [Term(f"{src}={lv}" if lv else src, "product", src, lv) for lv in sorted(levels.get(src, []))]
    terms.append(Term("is_case", "case"))
    return terms


def solve_design(gram: np.ndarray, n: int, case_index: int, tol: float = RANK_TOLERANCE, absorbed: int = 0) -> DesignFit:
    """Rank, pseudo-inverse row and orthonormal basis map from the Gram matrix of the scaled design.

    With X'X = V diag(l) V' restricted to eigenvalues above tol * max(l): pinv(X'X) = V l^-1 V', and
    Q = X V l^-1/2 has orthonormal columns spanning X, so a fit's residual sum of squares is
    y'y - |Q'y|^2.  The contrast is estimable when dropping its column lowers the rank.  absorbed is the number of levels whose
    means were taken off the design.
    """
    p = gram.shape[0]
    lam, vec = np.linalg.eigh(gram)
    top = float(lam.max()) if p else 0.0
    if top <= 0:
        return DesignFit(n, 0, n - absorbed, False, float("nan"), np.zeros(p), np.zeros((p, 0)))
    keep = lam > tol * top
    vr, lr = vec[:, keep], lam[keep]
    rank = int(keep.sum())
    g = (vr / lr) @ vr.T
    basis = vr / np.sqrt(lr)
    others = [k for k in range(p) if k != case_index]
    lam_others = np.linalg.eigvalsh(gram[np.ix_(others, others)]) if others else np.zeros(0)
    rank_others = int((lam_others > tol * top).sum())
    return DesignFit(
        n=n, rank=rank, df=n - rank - absorbed, estimable=rank_others < rank,
        g_cc=float(g[case_index, case_index]), contrast_row=g[case_index, :].copy(), basis=basis,
    )


def nested_basis(gram: np.ndarray, base: list[int], extra: list[int], tol: float = RANK_TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Maps from the terms to orthonormal columns: one for the space of the base terms, one for what the extra terms add to it.

    gram is that of the scaled design.  Each map has a row per term of gram; the second has as many columns as the extra
    terms raise the rank, and its columns are orthogonal to the first's.  A fit's sum of squares falls by the squared
    products of the second with y when the extra terms join the model.
    """
    top = float(gram.diagonal().max()) if gram.size else 0.0
    first, second = np.zeros((len(gram), 0)), np.zeros((len(gram), 0))
    if top > 0 and base:
        lam, vec = np.linalg.eigh(gram[np.ix_(base, base)])
        keep = lam > tol * lam.max()
        first = np.zeros((len(gram), int(keep.sum())))
        first[base] = vec[:, keep] / np.sqrt(lam[keep])
    if top > 0 and extra:
        shared = first.T @ gram[:, extra]
        lam, vec = np.linalg.eigh(gram[np.ix_(extra, extra)] - shared.T @ shared)
        keep = lam > tol * top
        turned = vec[:, keep] / np.sqrt(lam[keep])
        second = -first @ (shared @ turned)
        second[extra] += turned
    return first, second
