"""DataFrame transformations. Columns that an operator does not reference are passed through."""
