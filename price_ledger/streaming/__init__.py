"""Incremental loads over a stream of landed responses."""
