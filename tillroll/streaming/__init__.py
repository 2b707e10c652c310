"""Incremental jobs over arriving invoice lines."""
