"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents, web pages or embedding
vectors: finding personal data and secrets, near-duplicate and repeated-line removal, quality rules, language
identification, licence notices, benchmark decontamination, token files,
sequence packing, web archives, hard negatives and vector codes.  ``queries`` applies them to the tables of a data folder.
Nothing else in the package imports this subpackage.
"""
