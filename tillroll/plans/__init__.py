"""Jobs: each reads the store's tables from a folder and runs one operator chain on them."""
