"""DataFrame operators: envelope decoding, client normalisation and validation, sales conforming, latest-row merges."""
