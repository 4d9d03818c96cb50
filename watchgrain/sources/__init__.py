"""Readers and writers. All readers use explicit schemas, and all paths are passed as arguments."""
