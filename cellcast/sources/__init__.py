"""Readers and writers.

Each writer takes a directory and an output name. It overwrites its own previous output with that name,
refuses to overwrite anything else at that path, and leaves the rest of the directory unchanged.
"""
