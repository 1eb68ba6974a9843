"""Preparation of text collections for language-model training.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to whole delivered tables (``documents``, ``pages``, ``labels``,
``benchmark``, ``conversations``).
"""
