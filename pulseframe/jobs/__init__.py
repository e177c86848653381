"""Batch job entry points. Each takes input and output paths, and a rerun overwrites its output."""
