"""Generate catalogs, stock, orders and test subsets with deterministic sampling."""
