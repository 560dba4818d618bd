"""DataFrame-to-DataFrame operators of the readmission-risk engine."""
