"""Operators that prepare large text collections for language-model training.

Each module holds one operator over documents or web pages. Nothing outside
this package depends on it.
"""
