"""Jobs that maintain, query and export the user table."""
