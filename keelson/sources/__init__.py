"""Readers for the raw tables and archive members."""
