"""DataFrame -> DataFrame transforms; no I/O happens here."""
