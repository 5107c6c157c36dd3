"""Readers, parsers and writers for the clickstream tables."""
