"""Queries and batch jobs over the league tables, one module per subject."""
