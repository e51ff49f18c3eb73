"""Utilities that bound task and broadcast sizes regardless of data volume and skew."""
