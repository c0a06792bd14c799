"""Statistical models of payments and customers."""
