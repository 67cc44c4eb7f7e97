"""Operators that prepare a text corpus for language model training.

The rest of the library does not depend on this subpackage. Unless documented otherwise, operators
preserve all input rows and columns, and output columns overwrite input columns of the same name.
"""
