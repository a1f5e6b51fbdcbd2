"""Readers for the input tables and the raw files, pages, map layers and logs they contain."""
