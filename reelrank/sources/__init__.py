"""Data I/O: table schemas, data folders, submissions, the run log and scratch space."""
