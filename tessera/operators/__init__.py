"""DataFrame-to-DataFrame operators: text, keyed pairs, aggregates, records, user functions."""
