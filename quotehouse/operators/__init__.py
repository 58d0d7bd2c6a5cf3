"""DataFrame-to-DataFrame operators of the quote warehouse."""
