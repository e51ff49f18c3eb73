"""Nearest-neighbour search over dense vectors."""
