"""The persisted fact table and run log, their reporting views, and maintenance jobs."""
