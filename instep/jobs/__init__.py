"""Batch jobs that execute plans, publish tables and record each run."""
