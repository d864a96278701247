"""Column expressions: line splitting, time parsing, payload codec, states, tokens."""
