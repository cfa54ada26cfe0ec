"""Data quality checks for card data errors that would otherwise propagate silently downstream."""
