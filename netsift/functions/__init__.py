"""Column expressions for validation, engineered features, classes, probabilities, CSV fields and UTC time."""
