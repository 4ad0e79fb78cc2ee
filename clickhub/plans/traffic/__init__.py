"""Reports on traffic, content, visitors and server health."""
