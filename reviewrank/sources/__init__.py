"""Reading and writing: input tables, CSV, versioned outputs and scratch tables."""
