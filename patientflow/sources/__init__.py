"""Data sources: the clinic's tables, CSV exports and the CRM service."""
