"""Readers, writers and table-level preparation of the delivered inputs."""
