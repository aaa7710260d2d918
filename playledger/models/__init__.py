"""Statistical models for sales drivers, regional demand and forecasting."""
