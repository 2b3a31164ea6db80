"""Table builders for the silver and gold layers and the dashboard queries."""
