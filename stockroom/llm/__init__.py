"""Text preprocessing for language model training. Nothing else in the library imports this package.

``toxicity``         subword toxicity classifier and score-based filtering
``exact_dedup``      exact deduplication
``simhash``          near-duplicate detection with SimHash
``mixing``           upsampling and downsampling documents to target source proportions
``bpe``              byte-level BPE encoding with offsets, and decoding
``sentence_pieces``  SentencePiece encoding and decoding
``alignment``        token alignment and id co-occurrence between two tokenizers
``token_counts``     token counts per text
``token_files``      bit-packed token files with random access
``chat``             chat template rendering with turn and loss spans
``prefix_trie``      shared conversation prefixes
``warc``             WARC writing with revisit records, and parallel reading
``neighbours``       nearest-neighbour vector search using graph indexes
``queries``          jobs that run each of the above on a directory of tables
"""
