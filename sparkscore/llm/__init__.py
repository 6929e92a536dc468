"""Operators that prepare text for training language models. Nothing else in the library imports them.

They take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column, and share these conventions:

- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- Row-level operators (quality, secrets, PII, token counts) return every row, including duplicates and rows
  with a null id. Other columns pass through, unless a result column has the same name.
- Cross-document operators return one result per ``doc_id`` and ignore other columns.
  They drop rows with a null id and deduplicate by id, keeping the lexicographically greatest text.
"""
