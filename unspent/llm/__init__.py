"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. These rules apply to all operators:

- Null text is treated as an empty string. Texts are never truncated.
- Ids may be null or duplicated. Rows with the same id and text get the same results, and null ids sort last.
- Other columns pass through, except that a result column replaces an input column of the same name.
- An empty corpus gives an empty result.
"""
