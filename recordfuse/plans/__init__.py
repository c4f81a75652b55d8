"""Ready-made jobs: the company preset and the reports built on it."""
