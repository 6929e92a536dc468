"""Batch jobs.

Every job takes a SparkSession and a data directory and returns its main result as a DataFrame. Jobs that
write output accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Jobs that use saved models load them from ``models_dir``, which defaults to the data directory.
"""
