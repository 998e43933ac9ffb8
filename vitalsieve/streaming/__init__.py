"""Structured Streaming jobs. Each has a checkpoint and can be stopped and resumed at any point."""
