"""KPIs, statistics and dashboard data."""
