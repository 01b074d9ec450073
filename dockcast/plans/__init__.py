"""Batch jobs for the forecasting pipeline.

Each job takes a SparkSession and the raw input directory and returns a DataFrame. Its steps are
composable DataFrame transformations. Most modules have a companion `_sql` module with a reference
implementation in plain DuckDB SQL, which the tests compare each job against.
"""
