"""Row-level expressions for dates, vote history values, CSV fields and more."""
