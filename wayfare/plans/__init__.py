"""Whole jobs (jobs), the warehouse tables they load (warehouse), the lazy
model of fact, star and documents (model), the named queries (queries) and
their reference SQL (queries_sql)."""
