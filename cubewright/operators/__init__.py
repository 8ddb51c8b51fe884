"""Reusable ``DataFrame -> DataFrame`` transforms."""
