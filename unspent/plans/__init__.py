"""Jobs that read, transform and write data. Each is safe to rerun after an interruption at any point."""
