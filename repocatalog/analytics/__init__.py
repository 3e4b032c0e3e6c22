"""Reports, quality checks and models over the catalog and the capture logs."""
