"""Operators that prepare text corpora for language-model training.

They find copies and leaked test items, judge quality, language, licences and
URLs, and mix sources. Each module holds one operator; ``jobs`` applies them to
the tables of a data folder. Nothing else in the library imports this package.
"""
