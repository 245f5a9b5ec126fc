"""Declared schemas and DataFrame readers for batch and streaming sources."""
