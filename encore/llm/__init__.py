"""Operators that prepare text corpora for language-model training.

    quality_model   -- factorisation machine that scores a text's quality
    quality_rules   -- learned decision lists over text statistics
    contamination   -- benchmark passages found in training text
    jaccard         -- groups of documents whose word n-grams overlap strongly
    mixing          -- sources brought to target shares of words
    sharding        -- k-d tree of documents cut into shards of equal bytes
    perspectives    -- dialogues rendered once for each participant
    secrets         -- secret scans over a ledger of scanned content
    boilerplate     -- lines that repeat over the pages of one site
    token_counts    -- byte-pair token counts from a vocabulary file
    whitening       -- embeddings on their leading components, scaled to variance 1
    product_codes   -- embeddings as codebook indexes, one byte for each part
    near_vectors    -- groups of embeddings whose directions nearly agree
    queries         -- the operators applied to a folder of tables

`ragged`, `vectors` and `eigen` hold what several of them share.
"""
