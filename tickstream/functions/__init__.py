"""Column functions: trade fields, JSON frame checks, the Avro codec and
subscribe messages.  All return Columns and work in batch and streaming plans."""
