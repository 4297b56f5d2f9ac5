"""DataFrame operators: rankings, the board, ingest steps, audits and history."""
