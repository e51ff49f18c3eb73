"""I/O for input tables, archive text files, job outputs and scratch space."""
