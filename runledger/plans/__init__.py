"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs only read inputs, call operators and write outputs. Jobs that write also accept `out_dir`,
which defaults to a new subdirectory of the shared directory. Results are unaffected by duplicate
input rows or row order.
"""
