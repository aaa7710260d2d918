"""Data sources and storage: raw tables, CSV, JSON and the warehouse."""
