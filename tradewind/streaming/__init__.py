"""The reports kept current over trade files that keep landing."""
