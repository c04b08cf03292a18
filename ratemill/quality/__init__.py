"""Data-quality checks, audits and profiles that report issues without modifying data."""
