"""DataFrame operators of the risk engine, grouped by concern."""
