"""Domain-agnostic DataFrame operators that avoid processing a large group in a single task."""
