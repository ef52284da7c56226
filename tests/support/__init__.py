"""Shared test utilities: input builders, row-by-row reference implementations of the jobs, and comparison helpers."""
