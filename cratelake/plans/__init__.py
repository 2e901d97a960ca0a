"""The bronze, silver and gold layer jobs, and the refresh that runs them in order."""
