"""Statistical models for breakage, renewal and account anomaly detection."""
