"""Operators that turn a table of documents into language-model training data."""
