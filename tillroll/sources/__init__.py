"""Reading the store's tables and writing the warehouse."""
