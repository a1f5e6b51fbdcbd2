"""Change data capture between deliveries, and incrementally loaded tables."""
