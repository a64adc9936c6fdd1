"""Typed sources, lookup parsing and catalog sinks."""
