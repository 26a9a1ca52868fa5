"""Structured Streaming jobs: per-second and sliding-window counts with checkpoints."""
