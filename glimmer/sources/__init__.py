"""Scans and sinks: binary files, decoded images, text lines, prices, LIBSVM."""
