"""Entity resolution for title variants and related publishers that an exact name join misses."""
