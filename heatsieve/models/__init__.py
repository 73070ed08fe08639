"""Models trained on historical device data."""
