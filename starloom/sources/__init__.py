"""Schema definitions, readers, writers and table storage."""
