"""Readers for the raw text feeds and the typed archive."""
