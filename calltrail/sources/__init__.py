"""Readers: landed tables, API responses, staged JSON files, CSV."""
