"""Scans of the raw tables: file listings, phenotype sheet, atlas, sidecars and matrices."""
