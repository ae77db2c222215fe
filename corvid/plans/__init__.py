"""End-to-end jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that store
results take an output folder; when none is given they write under the
session's shared checkpoint folder.
"""
