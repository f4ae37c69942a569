"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id``, a ``text`` column and any other columns.
Unless an operator's docstring says otherwise:

- A null text has no words, lines or tokens, and stays null.
- A document is identified by its ``doc_id`` and text. Rows that match on both are the same document and get the
  same result; rows that share only the ID are different documents.
- Documents are ordered by ``doc_id``, nulls last, and then by a hash of the text.
- Other columns never affect the result. Columns added by an operator overwrite existing columns of the same name.
- Empty input produces an empty result with the usual schema.
- Texts of any length are processed without truncation. Words and shingles are compared by 64-bit hashes.
"""
