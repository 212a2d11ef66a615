"""Therapy sessions and follow-up feedback calls."""
