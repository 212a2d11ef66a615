"""Data quality audits that measure report reliability and reconcile reports with the source tables."""
