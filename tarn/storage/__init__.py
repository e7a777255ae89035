"""Storage layout of the lake's tables and atomic publishing of job output."""
