"""DataFrame-to-DataFrame operators over the snapshot, history and request tables."""
