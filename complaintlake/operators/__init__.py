"""Row-level operators: lookups, typing, cleaning, versions and data quality."""
