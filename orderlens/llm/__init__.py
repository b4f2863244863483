"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or web pages. The
operators take and return DataFrames; ``orderlens.llm.queries`` applies them
to the stored tables with production settings. Nothing else in the library
imports this subpackage.
"""
