"""Models that learn data quality expectations from the data instead of using hand-written rules."""
