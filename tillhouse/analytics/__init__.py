"""KPIs and business reports. Each takes a star schema and parameters and returns a DataFrame."""
