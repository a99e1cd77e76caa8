"""Per-ticker price forecast models, fitted from sufficient statistics aggregated in Spark."""
