"""Jobs: read the tables, run the operators, and (for the writing jobs) store the result."""
