"""Text corpus preprocessing for language model training.

=====================  ==========================================================================
``language_id``        Language identification using bit-sliced Bloom filters of n-grams
``url_filter``         Allow and block rules for hosts and paths
``pseudonyms``         Format-preserving pseudonymization of PII (numbers, dates and addresses)
``simhash``            Clustering of near-duplicate texts
``repeated_passages``  Removal of long passages that occur more than once
``embedding_dedup``    Clustering of near-duplicate vectors
``neighbours``         Approximate nearest neighbour search over vectors
``mixing``             Interleaving and upsampling of sources to target weights
``packing``            Packing of related documents into training windows
``token_files``        Compressed files of token ids
=====================  ==========================================================================

``queries`` applies each operator to the tables in a data directory. Nothing else in the library
depends on this package.
"""
