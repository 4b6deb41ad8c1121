"""Table maintenance jobs that handle duplicates, corrections and late-arriving data."""
