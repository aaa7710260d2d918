"""Data quality audits that detect source errors and data loss in the warehouse pipeline."""
