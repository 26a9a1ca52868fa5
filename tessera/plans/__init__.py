"""Runnable jobs: each takes a session and a data folder and returns a DataFrame."""
