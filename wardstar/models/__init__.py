"""Models trained on the star schema for bed planning, billing estimation and patient matching."""
