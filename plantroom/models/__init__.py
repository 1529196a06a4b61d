"""Statistical and machine learning models of equipment behavior."""
