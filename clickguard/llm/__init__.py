"""Training data preparation for document corpora: filtering, deduplication, mixing and tokenisation.

The operators share these conventions unless their docstring says otherwise:

- They return one row per input row, including duplicates, and no rows for an empty table.
- They keep the input columns and add their own. An output column replaces an input column of the same name.
- Null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
"""
