"""Build a run's planned changes and reports as DataFrames, without modifying any target."""
