"""Table-agnostic jobs and reports for change data capture (CDC) feeds."""
