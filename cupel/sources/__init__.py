"""Readers for the input tables and for the three feeds: API responses, document changes and CSV uploads."""
