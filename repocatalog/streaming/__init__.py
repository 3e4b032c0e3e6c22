"""Structured Streaming versions of the jobs, reading from append-only capture logs.

Captures may arrive arbitrarily late, so no query drops rows behind a watermark. Each function
starts and returns its query. By default the query stops after processing all available input;
with a trigger interval such as `every="5 minutes"` it keeps running.
"""
