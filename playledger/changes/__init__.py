"""Incremental updates that apply sales revisions and newly fetched records to stored tables."""
