"""Column-level building blocks: months, number parsing and incentive rules."""
