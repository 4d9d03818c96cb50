"""Batch jobs. Each validates its input before writing and is safe to rerun."""
