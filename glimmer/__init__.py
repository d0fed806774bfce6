"""glimmer: look-alike image search, stock screening, text tables and a small
classifier, written as Spark DataFrame, MLlib and Structured Streaming jobs.

Subpackages:

* ``functions``  - Column -> Column helpers (profile text, distances, names, text).
* ``sources``    - scans and sinks: binary files, decoded images, text lines,
                   price bars, LIBSVM lines, the warehouse catalog.
* ``operators``  - DataFrame -> DataFrame operators (pixels, faces, store,
                   matching, stocks, wide rows, classification).
* ``plans``      - end-to-end batch jobs that compose operators and write their
                   results into the shared work folder.
* ``streaming``  - the same jobs kept current over Structured Streaming input.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "workspace"]
