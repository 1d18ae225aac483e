"""Preparation of text corpora for language-model training.

Each module holds one operator from DataFrames to DataFrames; ``jobs`` applies them to the
tables of a folder.  Code that runs inside tasks is shipped with them, so executors need no
installed copy of this package.
"""

from carebook.shipping import ship_by_value

ship_by_value(__name__)
