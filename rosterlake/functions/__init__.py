"""Column expressions for user records: JSON, locations and dates."""
