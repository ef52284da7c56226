"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes the files added to its ``inbox_dir`` since its last run, or replays the input table
if no inbox is given. Use a separate store per job. No job sets a watermark, so late data is never dropped.
"""
