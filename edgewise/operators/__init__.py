"""DataFrame operators of a study: motion QC, cohort, edges, design, OLS, FDR and matrix reshaping."""
