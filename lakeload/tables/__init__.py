"""Define, load and maintain catalog tables."""
