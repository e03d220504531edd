"""Operators that prepare text corpora for training language models.

| Module | What it does |
| --- | --- |
| `quality` | Scores documents with a trained n-gram classifier |
| `lines` | Removes exact and near-duplicate lines, keeping the first occurrence |
| `simhash` | Groups near-duplicate documents by fingerprint |
| `repeats` | Removes byte substrings that also occur in an earlier document |
| `near_vectors` | Groups near-duplicate embeddings |
| `forest` | Finds approximate nearest neighbours |
| `pieces` | Encodes and decodes with a SentencePiece vocabulary |
| `packing` | Packs token ids into training sequences |
| `archives` | Converts ARC web archives to deduplicated WARC, and reads WARC |
| `licenses` | Detects licence notices |

`queries` applies these operators to the tables in a directory. Nothing else in the library depends on this package.
"""
