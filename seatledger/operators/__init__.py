"""DataFrame-to-DataFrame operators, one family per module."""
