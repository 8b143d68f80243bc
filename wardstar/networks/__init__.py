"""Graph jobs for patient record linkage and hospital network analysis."""
