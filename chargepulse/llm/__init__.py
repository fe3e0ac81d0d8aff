"""Preparation of text corpora for language-model training.

Each module holds one operator over a documents, pages or vectors table.
``jobs`` applies them to whole tables below one data folder.
"""
