"""Models trained on historical launches and runs."""
