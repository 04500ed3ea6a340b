"""Jobs to create, restore, inspect and import text dumps."""
