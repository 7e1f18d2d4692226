"""Operators that prepare text for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables with production settings.
"""
