"""Reports on items, stays and staff."""
