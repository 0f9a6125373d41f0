"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. ``queries`` applies each operator to a directory of tables.
"""

from tracklake.session import ship_with_tasks

ship_with_tasks(__name__)
