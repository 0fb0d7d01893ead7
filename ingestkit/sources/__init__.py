"""Readers: the project's tables, HTTP polling and published JSON results."""
