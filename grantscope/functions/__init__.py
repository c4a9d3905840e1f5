"""Column expressions: hex payload decoding, unit conversion and text labels."""
