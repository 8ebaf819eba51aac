"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; :mod:`tripflow.llm.queries`
applies them to a folder of tables.  Nothing else in the package imports this one.
"""
