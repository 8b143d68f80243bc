"""Reports on the star schema. Fact rows are not deduplicated by business key."""
