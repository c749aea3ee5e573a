"""Operators that prepare a text corpus for language-model training.

Nothing outside this subpackage imports it. Operators read only the columns they
name (``doc_id`` and ``text`` unless stated otherwise) and return only columns of
their own, so further input columns, whatever their names, change nothing.
"""
