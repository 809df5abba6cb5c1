"""DataFrame-to-DataFrame operators for both feeds; they work on batch tables and streams."""
