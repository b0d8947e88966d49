"""End-to-end jobs: stage composition from input tables, daily refresh,
training run and batch intake scoring."""
