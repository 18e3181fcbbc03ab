"""Job entry points that read from the given sources and write under a given output directory."""
