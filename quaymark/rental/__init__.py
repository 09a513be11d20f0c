"""Jobs for a film rental company, built from the generic operators.

Every job takes a SparkSession and a directory of Parquet tables, and returns a DataFrame. Jobs that
write also take a warehouse, defaulting to a scratch warehouse, and never modify the input
directory. Most jobs have an accompanying .sql file with the equivalent DuckDB query.
"""
