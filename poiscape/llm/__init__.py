"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

* null text is treated as an empty string, and a null ``doc_id`` is preserved;
* each input row produces one output row, so duplicate rows produce duplicate results;
* empty input produces an empty result with the usual schema;
* texts are never truncated;
* reports ignore all other columns, and filters pass them through unchanged, regardless of name.

Most operators scan their input more than once, so materialize it first if it is costly to compute.
"""
