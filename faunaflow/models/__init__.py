"""Models trained on warehouse data and evaluated on held-out rows."""
