"""Jobs that load, reload and export the clickstream warehouse."""
