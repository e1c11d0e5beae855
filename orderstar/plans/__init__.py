"""Composite jobs: the chained build, extract/transform/load stages and refreshes."""
