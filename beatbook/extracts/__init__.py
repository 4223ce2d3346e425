"""Single-step extracts that filter, clean, join or aggregate data for downstream use.

Each extract exposes one step of the larger jobs as a standalone job. As with those jobs, the
equivalent DuckDB query is in the corresponding ``*_sql`` module.
"""
