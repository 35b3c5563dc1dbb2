"""Readers and writers for input tables, snapshot tables, text reports and databases."""
