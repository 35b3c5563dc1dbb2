"""Keep a derived table in sync with a versioned source of truth using Spark."""

__version__ = "0.1.0"
