"""Pipeline steps that write to the warehouse, and the daily job that orchestrates them."""
