"""DataFrame operators: cleaning, merges, constraints, checks and reports."""
