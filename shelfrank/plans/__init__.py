"""Batch jobs, grouped by domain.

A job is a function of `(spark, data_dir)`, where `data_dir` holds the shop's Parquet tables. Jobs
that write tables put them in `folder`, by default a new one under the shared checkpoint directory.
"""
