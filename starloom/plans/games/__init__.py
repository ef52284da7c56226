"""Batch jobs over tic-tac-toe move logs."""
