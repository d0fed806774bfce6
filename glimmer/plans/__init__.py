"""End-to-end batch jobs composed from operators; each writes what it keeps."""
