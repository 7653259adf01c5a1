"""Load plans: sources, watermarks and execution order."""
