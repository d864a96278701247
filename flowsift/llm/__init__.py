"""Operators for preparing language-model training data: packing, search, linking, formatting, extraction, scoring, encoding."""
