"""Reports, rankings, rollups, joins and data-quality checks."""
