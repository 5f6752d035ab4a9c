"""Operators that prepare a text corpus for training language models.

Each module implements one DataFrame transformation; ``jobs`` applies them to a corpus
directory. Unless its docstring says otherwise, an operator

- treats null text as empty and never truncates input text, regardless of length;
- treats each row as a document, so null ids and duplicate rows are allowed;
- returns an empty DataFrame with the usual schema for empty input;
- passes unused columns through, but overwrites any with the same name as a column it adds;
- returns the same rows regardless of input order or partitioning.
"""
