"""Reports on how visitors navigate the site."""
