"""End-to-end jobs that read archive files and write tables.

Every job takes its input paths and an ``output`` folder (see :class:`reelkin.sources.runs.Run`),
quarantines malformed lines there, and returns its main table.
"""
