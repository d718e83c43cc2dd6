"""Data quality audits for missing, rejected, corrected, duplicated or leaked data."""
