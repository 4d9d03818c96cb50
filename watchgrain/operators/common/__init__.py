"""Skew-safe building blocks that keep partitions balanced when the data has hot keys."""
