"""DataFrame transformations for the harvest pipeline.

Operators never modify stored tables. Those that iterate or need a stable order write checkpoints.
"""
