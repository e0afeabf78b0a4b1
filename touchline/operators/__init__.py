"""Reusable DataFrame building blocks: aggregation, constraint checks, ids, running totals, page flattening."""
