"""Operators that turn a raw text corpus into training data for language models.

Text operators take a DataFrame with a ``text`` column and, if they compare documents, an integer
``doc_id``. Operators that score or flag documents preserve all input rows and columns and append
their own columns, overwriting any with the same name. The source audit and collocation mining
produce corpus-level reports. Nothing else in the library depends on this package.
"""
