"""Tables populated by an initial load and updated incrementally from change feeds."""
