"""Fitted models: preprocessing, classifiers, model selection, projections and explanations."""
