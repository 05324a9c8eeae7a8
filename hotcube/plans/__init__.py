"""End-to-end analyses composed from the operators, and table-level jobs."""
