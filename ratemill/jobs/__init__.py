"""Batch jobs that write to a warehouse.

Functions that take a `Warehouse` implement the jobs. Functions that take `(spark, data_dir)` run a job
against a temporary warehouse and return its result, allowing a dry run without modifying existing data.
"""
