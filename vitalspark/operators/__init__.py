"""DataFrame-to-DataFrame operators; each takes ``keys`` for the subject key."""
