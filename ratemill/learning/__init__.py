"""Machine learning models, evaluated on accuracy. Results are reproducible across runs."""
