"""The warehouse's transformations, grouped by layer."""
