"""Incremental maintenance of cell counts and hot spots."""
