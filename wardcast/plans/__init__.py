"""Jobs for the readmission study.

Each job takes a SparkSession and the directory of input tables, and returns a DataFrame. Jobs that
also write data accept an ``output`` location, which defaults to a new directory on shared storage.
"""
