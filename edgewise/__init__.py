"""Spark-native connectome-wide case-control association studies.

The package turns raw study inputs (a phenotype sheet, atlas label lists,
per-run motion sidecars and per-run region-by-region correlation matrices)
into covariate-adjusted, FDR-corrected edge statistics, one study or a whole
sweep of denoising strategies at a time.  Every step is a DataFrame-to-
DataFrame function so Catalyst plans the whole sweep as one job.
"""

from edgewise.plans.inputs import StudyInputs, read_inputs
from edgewise.plans.specs import StudySpec

__all__ = ["StudyInputs", "StudySpec", "read_inputs"]
