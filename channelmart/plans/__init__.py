"""Batch jobs. Each takes its storage locations as arguments and is safe to rerun after an interruption at any point."""
