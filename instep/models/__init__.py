"""Models that help data stewards decide what a sync should preserve and which records to review."""
