"""Main text extraction from web pages, using gradient-boosted trees to classify DOM nodes.

``dom`` parses pages, ``features`` computes node features, ``boosting`` implements the model, ``layouts`` generates
synthetic labelled pages, and ``extractor`` has the Spark jobs for training and extraction.
"""
