"""Data quality checks on incoming data, and reports on the effects of cleaning and insert-only loading."""
