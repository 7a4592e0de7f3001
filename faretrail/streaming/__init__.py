"""Streaming jobs that update tables incrementally. Each processes the available files, checkpoints and exits."""
