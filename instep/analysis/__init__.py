"""Analyses that explain drift and data quality issues before and after a sync."""
