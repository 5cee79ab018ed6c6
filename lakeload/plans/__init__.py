"""Load plans, which define a run's sources, target tables and transformation rules."""
