"""DataFrame operators: quotes, mentions, tweets, windows, lateness, index, positions."""
