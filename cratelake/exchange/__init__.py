"""Jobs that import files from and export tables to external systems."""
