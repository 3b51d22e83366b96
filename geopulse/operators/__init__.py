"""DataFrame-to-DataFrame building blocks.

Each operator takes column names as arguments and returns a lazy DataFrame,
so Catalyst sees the whole job and can push filters and projections down to
the scan.
"""
