"""Data quality jobs that monitor deliveries, rule results and anomalies."""
