"""DataFrame-to-DataFrame transformations: selection, key lookup, metadata and envelopes."""
