"""Operators that turn a crawl of documents into language-model training data.

Every operator takes and returns a DataFrame.  It reads the id and text columns it
is given, ignores all other columns, and fixes the names of what it returns, so
extra or clashing columns in the input never matter.

* ``quality``      - order quality rules by what they reject for their cost.
* ``line_templates`` - find and drop lines that recur across documents.
* ``exact_dedup``  - group documents with equal texts.
* ``near_dedup``   - group documents with similar texts.
* ``licenses``     - find license notices.
* ``encoding``     - token ids of whole texts, and back.
* ``packing``      - fill training windows with documents.
* ``token_files``  - compressed files of token ids.
* ``sharding``     - split a corpus into shards of bounded size.
* ``chat``         - training examples from conversations.
* ``repetition``   - periodic runs of words inside a document.
* ``manifest``     - a Merkle tree over the dataset, and proofs for its documents.
* ``token_counts`` - lengths of texts in tokens.

``queries`` applies each of them to a folder of tables.
"""
