"""Models trained on the click log."""
