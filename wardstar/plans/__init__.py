"""End-to-end load plans that commit raw uploads to the warehouse and report each one's outcome."""
