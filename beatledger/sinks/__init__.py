"""Writers for reports and tables. Existing output is never modified or deleted."""
