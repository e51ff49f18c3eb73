"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` column and a
``text`` column. They read only their documented columns, so extra columns may have any name.
Nothing else in the library depends on this package.
"""
