"""Statistical models fitted to the warehouse tables."""
