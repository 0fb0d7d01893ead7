"""Column functions: strict JSON inspection, text limits and number text."""
