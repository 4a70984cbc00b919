"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages, vectors or
chat turns, together with the job that applies it to a folder of tables:

* ``ngram_join``      - documents linked by n-gram Jaccard similarity
* ``sharding``        - shards that all match the mixture of sources
* ``decontamination`` - documents that hold benchmark passages
* ``vector_search``   - exact top-k inner products
* ``substring_dedup`` - passages repeated across documents
* ``toxicity``        - abusive language, misspelled terms included
* ``chat_format``     - conversations as training text with loss flags
* ``secret_scan``     - credentials and high-entropy strings
* ``mixing``          - sources repeated or thinned to target weights
* ``warc``            - web archives written and read in chunks
* ``token_files``     - token ids as flat binary files that map into memory
* ``token_alignment`` - tokens of two tokenizers that belong together
* ``source_audit``    - how far the wording of each source departs from the others

Nothing outside this subpackage imports it.
"""
