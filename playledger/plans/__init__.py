"""Warehouse tables and refresh logic for the bronze, silver and gold (star schema) layers."""
