"""Column-level functions: strict parsing, calendar, weather and carbon features."""
