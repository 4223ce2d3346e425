"""Batch jobs, by subject.

A job is a function of a session and a source of tables that returns a DataFrame. Beside each
module, a ``*_sql`` module states the same results in DuckDB SQL, as an independent cross-check.
"""
