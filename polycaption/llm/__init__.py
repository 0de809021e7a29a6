"""Prepare text corpora for language model training: filter, deduplicate, mix and pack.

Operators take and return DataFrames, and follow these conventions:

- Null text is treated as empty, and an empty input yields an empty result with the usual schema.
- Columns that an operator does not read may have any name. When input rows are returned, added
  columns overwrite input columns of the same name.
- Ids should be unique integers, but null or duplicate ids never cause row loss or fan-out.
"""
