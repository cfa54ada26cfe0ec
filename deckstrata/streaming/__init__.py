"""Structured Streaming jobs that update tables incrementally as files arrive.

Each job returns its running query. Checkpoints are stored under the lakehouse root, so a restarted
job resumes where it stopped without losing or duplicating input.
"""
