"""Operators that prepare document collections as language-model training data."""
