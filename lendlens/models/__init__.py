"""Training, persistence, scoring and explainability for the four default-risk models."""
