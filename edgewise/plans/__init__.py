"""Whole studies, sweeps of studies and the reports built on them."""
