"""ML models for weekly counts, hourly beat profiles and arrest probability."""
