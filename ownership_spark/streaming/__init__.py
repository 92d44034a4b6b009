"""Incremental and streaming publication."""
