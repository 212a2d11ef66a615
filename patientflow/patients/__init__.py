"""Patient-level views: sponsorship, care team, diagnoses, activity and identity."""
