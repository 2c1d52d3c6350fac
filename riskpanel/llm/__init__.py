"""Operators that prepare documents, web pages and vectors for language-model training."""
