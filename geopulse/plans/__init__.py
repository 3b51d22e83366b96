"""End-to-end jobs.

Each job takes a session and the folder of input tables (``root``), plus
optional parameters, and returns its result as a DataFrame.  Jobs that publish
tables write them under a new run folder inside the shared checkpoint folder
unless the caller names an output folder.
"""
