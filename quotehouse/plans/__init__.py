"""Jobs composed from the operators; each reads the stored tables from a folder."""
