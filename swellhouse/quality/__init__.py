"""Declarative data quality checks and standalone audits."""
