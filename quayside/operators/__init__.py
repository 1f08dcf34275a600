"""DataFrame-to-DataFrame operators: tokens, keyed changes, reports, calls, text, synthesis."""
