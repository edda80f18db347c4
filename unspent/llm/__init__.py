"""Operators that prepare a text corpus for training language models.

| Module | Purpose | Method |
|---|---|---|
| `html_extraction` | main content extraction | boosted trees over DOM nodes, with hierarchical decoding |
| `near_duplicates` | near-duplicate clustering | b-bit MinHash, verified against the full shingle sets |
| `personal_data` | PII detection and masking | pattern matching, and indicator terms scored by mutual information |
| `decontamination` | benchmark contamination detection | latent semantic retrieval, then subsequence and answer checks |
| `subword_sampling` | SentencePiece encoding and decoding | Gumbel top-k by perturbed A-star search |
| `toxicity` | expected severity scoring | cumulative-link ordinal regression |
| `quality` | text quality classification | histogram boosted trees over document statistics |
| `repeated_passages` | duplicate passage detection across documents | seeding, collinear chaining and alignment |
| `neighbours` | nearest-neighbour vector search | hash-prefix forest |
| `language` | language identification | hyperdimensional n-gram profiles |

Operators read a document's text from the `text` column and its integer ID from `doc_id`. Operators that add columns
overwrite existing columns of the same name and preserve the rest. `queries` applies each operator to a data folder.
"""
