"""Runnable jobs: each reads a table root and returns (or writes) its result."""
