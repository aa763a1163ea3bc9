"""Column expressions: JSON decoding and encoding, CSV field splitting, labels."""
