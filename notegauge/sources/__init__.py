"""Storage I/O for input tables, note folders, the history and scratch space."""
