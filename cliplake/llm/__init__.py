"""Prepare text corpora for training language models.

The operators take a DataFrame of documents with a ``text`` column and, where order or identity
matters, an integer ``doc_id``. Unless documented otherwise:

- they return the input rows with result columns added, overwriting any input column with the
  same name;
- null text is treated as an empty string, and text is always processed without truncation;
- duplicate rows are preserved, and empty input produces empty output;
- a *word* is a sequence of characters other than ASCII whitespace.

Nothing else in the library depends on this package.
"""
