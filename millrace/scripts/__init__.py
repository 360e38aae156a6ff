"""Stand-alone scripts that tasks run as separate processes."""
