"""Readers: deployment tables and the datasets this package writes."""
