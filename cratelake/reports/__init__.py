"""Summary reports on the product catalog, inventory and clients."""
