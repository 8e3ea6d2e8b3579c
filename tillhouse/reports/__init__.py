"""Reports on sales, prices, customers and competitor sites, computed from the models."""
