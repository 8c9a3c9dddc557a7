"""Preparation of large text corpora for language-model training.

Each module holds one operator and the ``*_job(spark, tables_dir)`` functions
that apply it to stored tables:

* ``url_filter``       - host rules and character language models over URLs
* ``quality``          - document quality from text statistics
* ``bpe``              - exact BPE encoding and decoding of whole texts
* ``toxicity``         - toxic text from word lists and writing style
* ``token_store``      - token ids in shards with a keyed index
* ``language_id``      - the language of a text from letter sequences
* ``near_copies``      - exact similarity join of word-shingle sets
* ``vector_search``    - nearest neighbours of embedding vectors
* ``decontamination``  - benchmark passages, also with changed slots
* ``license_scan``     - license phrases and license texts
* ``conversation_trie`` - shared beginnings of conversations
* ``whitening``        - uncorrelated components of vectors
* ``web_archive``      - pages in WARC archives

Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers by value, so executors
# need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
