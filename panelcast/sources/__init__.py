"""I/O for declared input tables, CSV import and export, stored tables and shared folders."""
