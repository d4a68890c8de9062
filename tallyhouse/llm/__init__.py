"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator
returns one row per input row, keeping the input columns and adding its output columns. An output
column replaces any input column of the same name. The rest of the library does not depend on this
package.
"""
