"""Models trained on the card catalogue. All are deterministic across runs."""
