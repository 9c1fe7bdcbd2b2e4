"""Operators that prepare text for training language models.

Each module holds one operator over ordinary DataFrames; ``queries`` applies
them to the tables ``documents``, ``pages``, ``benchmark`` and
``conversations`` of a folder.  Nothing else in the library imports this
package.
"""
