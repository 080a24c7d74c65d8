"""Data quality rules, profiling, drift metrics and anomaly detection."""
