"""Generic, feed-agnostic DataFrame transformations."""
