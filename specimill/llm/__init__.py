"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

The URL, embedding and conversation operators document their own edge cases. All other operators
take a DataFrame with an integer ``doc_id`` and a string ``text``, and follow these conventions
unless documented otherwise:

* Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
* Each text is loaded in full. Task memory scales with the longest text, not with corpus size.
* "Earlier" means a smaller ``doc_id``. Null ids sort last, and different texts with the same id
  are ordered by hash.
* Rows with the same ``doc_id`` and ``text`` count as one document, and each gets the same result.
* Other columns pass through regardless of name or value, except that output columns overwrite
  input columns with the same name.
* Empty input produces an empty DataFrame with the usual output schema.
"""
