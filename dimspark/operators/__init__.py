"""Relational building blocks shared by the jobs: dedup, lookups, running counts,
top-k, OLAP groupings, load modes, layout and quality checks."""
