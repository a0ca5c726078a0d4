"""The data work of the warehouse, one module per layer."""
