"""Data quality checks for raw text, typed order lines and the star schema."""
