"""Load messy hospital admission uploads into a star schema and report on it with Spark."""
