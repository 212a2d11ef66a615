"""CRM lead pipelines: crawl the API, parse its responses and sync the Leads tab."""
