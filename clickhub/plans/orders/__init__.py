"""Order, sales and stock reports built from the change feed."""
