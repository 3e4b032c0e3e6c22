"""CLI entry point for `python -m repocatalog`."""

from repocatalog.cli import main

main()
