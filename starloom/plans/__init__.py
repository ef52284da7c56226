"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables also take an output directory, which defaults to a new directory
under the session's checkpoint directory.
"""
