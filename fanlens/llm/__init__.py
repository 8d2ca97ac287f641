"""Preparation of text corpora for training language models: tokens, copies, quality, packing."""
