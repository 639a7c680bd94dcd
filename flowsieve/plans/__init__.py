"""End-to-end jobs built from the operators: data preparation and model validation."""
