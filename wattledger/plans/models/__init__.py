"""Models trained on readings and evaluated on held-out data."""
