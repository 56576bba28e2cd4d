"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` holds
one runnable job per operator, as a function of (spark, folder).
"""
