"""End-to-end batch jobs. Each updates a stored catalog atomically and is idempotent."""
