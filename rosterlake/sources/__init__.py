"""Storage I/O for landing files, bronze feeds, stored tables and the catalog."""
