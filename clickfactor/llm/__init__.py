"""Text and vector operators for preparing language-model training data at scale.

Each module holds one operator that takes and returns DataFrames:

- ``toxicity``: subword-embedding toxicity scores
- ``ngram_join``: near-duplicate groups by exact Jaccard similarity of word shingles
- ``lsh_forest``: near-duplicate groups by sorted MinHash signatures
- ``language_model``: n-gram log probabilities from a compact trie
- ``page_text``: main text of web pages by paths that a host's pages agree on
- ``chat_format``: chat markup with a loss mask
- ``warc``: web archives with a two-level capture index
- ``decontamination``: documents that contain benchmark items, edited copies included
- ``licences``: licence of every file of a source tree
- ``neighbours``: approximate nearest neighbours over a neighbour graph
- ``mixing``: sampling sources to target weights
- ``vector_codes``: short codes for vectors, from codebooks of their parts
- ``importance``: drawing the documents that resemble a target collection

``jobs`` applies them to a folder of Parquet tables.
"""
