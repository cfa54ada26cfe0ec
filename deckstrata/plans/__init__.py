"""Batch jobs for the card pipeline, from the source export to both Gold layers."""
