"""Structured Streaming jobs.

Each job takes source, output and checkpoint directories and returns its active queries. A companion
report function with the signature ``(spark, data_dir)`` streams an entire input table through the
job and returns the job's output.
"""
