"""DataFrame -> DataFrame operators; no I/O, the clock and parameters passed in."""
