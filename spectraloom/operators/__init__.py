"""Reusable, storage-agnostic DataFrame transformations."""
