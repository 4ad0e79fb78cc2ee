"""Jobs that transform raw log lines into clean requests, page views and visits."""
