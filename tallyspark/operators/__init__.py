"""DataFrame-to-DataFrame operators: rollups, series, detectors and reports."""
