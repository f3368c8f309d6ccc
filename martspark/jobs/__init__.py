"""Jobs that write the warehouse tables.

Each stage reads only persisted tables, so it can run independently. Every table stores the input
versions it was built from alongside its data. Stages use these to process new data incrementally,
skip unchanged inputs, and resume after an interruption.
"""
