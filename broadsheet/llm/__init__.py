"""Operators that prepare a text corpus for training language models.

==================== ==========================================================================
``licenses``         detect licence notices using a positional index of rare words
``toxicity``         score severity with ordinal regression and filter out toxic documents
``line_dedup``       remove lines seen in earlier documents, prefiltered by two Bloom filters
``substring_dedup``  remove passages seen in earlier documents using partitioned suffix trees
``simhash``          cluster near-duplicates by fingerprint and keep one document per cluster
``winnowing``        fingerprint texts so that every long shared passage is detected
``decontamination``  detect benchmark passages using spaced seeds, allowing word substitutions
``bpe``              encode and decode using lookup tables of distinct words and token pieces
``sharding``         shuffle rows deterministically into equal-sized shards
``token_shards``     write token sequences in training order as fixed-stride binary files
==================== ==========================================================================

``corpus`` defines their shared input contract, and ``queries`` applies them to a directory of tables.
"""
