"""Data quality audits of the feed and silver: invalid data, cleaning results and their impact."""
