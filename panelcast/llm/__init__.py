"""Preparing text corpora for language-model training: filters, duplicate removal,
decontamination, token counts and packing, each a Spark job over a table of documents.

Every operator takes a DataFrame with an id column and a text column (``doc_id`` and
``text`` unless named otherwise) and ignores all other columns, whatever their names.
"""
