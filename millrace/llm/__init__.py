"""Operators that prepare a corpus for training language models.

=================== ==================================================================================================
``warc``            indexed web archives and range reads of selected records
``extraction``      main-text extraction from web pages
``language``        language identification
``quality``         calibrated quality scores
``jaccard``         near-duplicate clustering by Jaccard similarity of word n-grams
``embedding_dedup`` near-duplicate clustering by cosine similarity of embeddings
``substring_dedup`` removal of duplicate lines and passages
``decontamination`` removal of benchmark items
``chat``            conversion of conversations to training examples
``packing``         packing of tokens into fixed-length sequences
=================== ==================================================================================================

``queries`` applies each operator to a directory of tables. Nothing else in Millrace depends on this package.

All operators handle edge cases the same way. Null text is treated as an empty string. Every input row is accounted for,
including duplicate rows and rows with duplicate ids. Extra columns are ignored or passed through; any whose name
collides with an output column is overwritten. Empty input produces empty output.
"""
