"""Operators for preparing language-model training text at corpus scale.

Each module holds one operator as functions from DataFrame to DataFrame, plus a
thin `(spark, data_dir)` job over the corpus tables:

  secret_scan      credentials, by pattern and by randomness tests
  token_rollup     token totals kept up to date from signed changes
  decontamination  documents that contain benchmark passages
  line_dedup       lines repeated across documents
  jaccard_join     near-duplicate documents by shingle sets
  quality_rules    quality filter with risk-controlled cut-offs
  suffix_dedup     long byte strings that occur more than once
  arc_convert      legacy web archives to WARC
  byte_bpe         byte-level BPE encoding and decoding
  context_mixing   text scoring by mixed predictions of nested contexts
  language_id      language of each text, by naive Bayes over character n-grams
  phrase_mining    word sequences that occur together more often than by chance
  prefix_trie      shared beginnings of conversations, with totals of everything below

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Code that runs in Python workers is shipped by value: executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
