"""Clinic and CRM reporting on Spark: visits, care plans, sessions, feedback and leads."""

__version__ = "0.1.0"
