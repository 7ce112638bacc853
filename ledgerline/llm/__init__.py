"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function of DataFrames with its own parameters.
:mod:`ledgerline.llm.queries` applies them, with production parameters, to the tables of a
folder. Nothing else in the library imports this package.
"""
