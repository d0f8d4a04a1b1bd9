"""Preparing text corpora for language-model training: filters, de-duplication, decontamination, packing.

Operators take and return DataFrames.  A document is a row with ``doc_id`` and ``text``; other
columns are carried or ignored as each operator states.  Rows that share a ``doc_id`` count as one
document, and a null ``doc_id`` as one document that sorts before all others, unless an operator
says otherwise.  ``encore.llm.jobs`` holds the runnable jobs over a folder of source tables.
"""
