"""Executor-side kernels that the operators run on one batch of rows at a time."""
