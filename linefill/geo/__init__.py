"""Corridors, facilities and key-point locations. Source geometry is never modified; derived data is kept separate."""
