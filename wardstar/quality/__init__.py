"""Data quality checks that emulate database constraints and detect anomalous records."""
