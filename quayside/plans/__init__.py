"""Schedulable pipeline jobs. Each reads from and writes to a lake, publishing its output in a single commit."""
