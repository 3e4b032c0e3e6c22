"""Slow, row-by-row reference implementation of the jobs. It shares no logic with the library."""
