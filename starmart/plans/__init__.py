"""Plans: the staged star, the daily star, the flat clean and the dashboards."""
