"""Batch jobs. Each takes a SparkSession and an input directory and returns its result as a DataFrame.

Jobs that write tables also take an ``output_dir``; see ``linefill.storage.outputs.Outputs``.
"""
