"""Scans and parsers of the raw inputs."""
