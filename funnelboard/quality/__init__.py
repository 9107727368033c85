"""Data quality checks for order, territory and target issues that distort the report."""
