"""Incremental jobs that keep published tables current as raw inputs land."""
