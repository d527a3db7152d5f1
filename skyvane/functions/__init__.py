"""Column functions: payload decoding and parsing, event time, clamping, ids."""
