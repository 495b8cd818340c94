"""Operators that prepare text corpora for training language models.

The rest of the library doesn't depend on this package. Its operators follow three conventions:

- Documents are rows with ``doc_id`` and ``text`` columns. Null text is treated as empty.
- Operators that add columns preserve all others, regardless of name. An input column is overwritten only if it
  has the same name as an output column.
- Results are deterministic and independent of row order and partitioning, so tasks are safe to retry.
"""
