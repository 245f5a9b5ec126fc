"""Streaming jobs that update stored results incrementally and resume after a restart."""
