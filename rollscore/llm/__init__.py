"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Reporting
operators return one row per input row with only their own columns; cleaning operators return the
input columns, regardless of their names. Nothing else in the library depends on this package.
"""

from rollscore.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
