"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to a directory
of tables; the other modules take and return DataFrames.
"""

from lotwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)
