"""Monitor survey collection with Structured Streaming as returns arrive.

Late data is always accepted, so there are no watermarks: results don't depend on arrival order,
micro-batch boundaries or restarts. State is retained for one collection period.
"""
