"""DataFrame operators: cleaning, series windows, joins, statistics, reports, models."""
