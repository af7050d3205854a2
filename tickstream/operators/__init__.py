"""DataFrame-to-DataFrame jobs.  Each takes and returns DataFrames, collects
nothing to the driver and works on batch input; the per-row ones also work on
streams."""
