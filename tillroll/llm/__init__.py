"""Text corpus preparation for language model training: filtering, deduplication, scans, mixing and tokenized output.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Row-wise operators return the input
rows with result columns added, replacing any input column of the same name. Cross-row operators return only IDs and
results, and have a companion function that applies those results to the full rows. Empty input produces an empty
result with the usual schema. Nothing else in the library imports this package.
"""
