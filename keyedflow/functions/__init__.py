"""Column functions and seeded attribute generators."""
