"""DataFrame-to-DataFrame jobs over export lines, messages and feed events."""
