"""DataFrame-to-DataFrame transforms: cleaning, consolidation, history,
datasets, diagnostics, contracts, evaluation, learning and scoring."""
