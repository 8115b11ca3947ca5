"""End-to-end jobs of the user-profile pipeline, each a function of (spark, data folder)."""
