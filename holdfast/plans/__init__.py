"""The warehouse: staging, the customer KPI mart, and the jobs that build and refresh them."""
