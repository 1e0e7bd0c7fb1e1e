"""Data quality audits for issues that the batch layers silently accept."""
