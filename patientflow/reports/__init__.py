"""The four published reports and their refresh job."""
