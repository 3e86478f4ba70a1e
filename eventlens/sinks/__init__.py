"""Sinks that let a job be safely rerun after an interruption at any point."""
