"""Preparation of text corpora for training language models. See ``README.md`` in this folder.

Operators take DataFrames and read only their documented columns, so extra input columns never cause name collisions.
``queries`` applies each operator to the tables in an input directory. The rest of the library does not depend on this
package.
"""
