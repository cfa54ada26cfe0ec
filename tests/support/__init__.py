"""Shared test helpers: synthetic tables, assertions, plan inspection and a source database."""
