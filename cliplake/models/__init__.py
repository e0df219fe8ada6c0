"""Models trained on the data lake."""
