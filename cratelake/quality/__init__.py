"""Audits and row-level checks for data quality issues that the lake layers do not reject."""
