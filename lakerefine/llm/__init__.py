"""Preparing text corpora for language-model training.

Each module holds one operator as DataFrame functions that keep their real
outputs (texts, spans, files); ``jobs`` applies them to the tables of a data
folder and condenses the outputs to counts and digests.
"""
