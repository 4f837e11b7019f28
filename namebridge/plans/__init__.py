"""Scalable query patterns: reliable materialization, size-checked broadcast joins, salted joins and running totals."""
