"""Operators that turn crawled text into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``; some operators also read ``lang`` and
``source``. Throughout the package:

- null text is treated as empty, and a null id, language or source is treated as a regular value;
- reports have one row per input row, so duplicate rows are preserved;
- other input columns are ignored by reports and passed through unchanged by filters, regardless
  of their names;
- empty input produces an empty result, and texts are read in full, without truncation.
"""
