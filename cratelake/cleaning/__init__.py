"""Jobs that clean and deduplicate records."""
