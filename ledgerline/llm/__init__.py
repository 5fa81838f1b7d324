"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and a ready-made job
``<name>_at(spark, folder)`` that applies it to the whole landed table.
Nothing outside this package imports it.

* ``mixing``     -- copy documents so that sources reach target word counts.
* ``chat``       -- training examples from chat transcripts.
* ``substrings`` -- passages repeated across documents.
* ``bpe``        -- byte-level BPE encoding and decoding.
* ``syncmers``   -- position-aware document fingerprints.
* ``minhash``    -- near-duplicate groups.
* ``ngram_join`` -- documents whose three-word runs are nearly the same.
* ``collocations`` -- phrases whose words stand together more than by chance.
* ``quantizing`` -- short codes for vectors, with learned codebooks.
* ``topk``       -- exact nearest vectors by inner product.
* ``credentials``-- secrets in text, confirmed by their structure.
* ``toxicity``   -- abusive clauses, scored by a pattern grammar.
* ``licences``   -- licences of files and the folders they cover.
"""
