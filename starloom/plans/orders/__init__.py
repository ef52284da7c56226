"""Order star schema and business reporting tables."""
