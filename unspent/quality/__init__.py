"""Data quality: validation tests for the models, and audits of the records they exclude."""
