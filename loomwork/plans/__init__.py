"""End-to-end queries: operators wired to input tables and output files."""
