"""Structured Streaming jobs.

Each job is a `StreamJob` that can run on live streams. A companion function taking
`(spark, data_dir)` replays archived tables through the same job.
"""
