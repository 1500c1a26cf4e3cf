"""Batch jobs. Each takes a session and the folder of source tables and returns a DataFrame.

A module ending in ``_sql`` states the results of its namesake in plain DuckDB SQL. The jobs
never run that SQL; it is the definition that the tests hold them to.
"""
