"""Readers and writers for the layers and their raw inputs."""
