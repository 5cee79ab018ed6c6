"""Data quality reports on the completeness, timeliness and validity of loads."""
