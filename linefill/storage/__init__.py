"""Storage layer: scratch tables in the shared checkpoint directory and persistent tables in the output directory."""
