"""Streaming jobs that keep warehouse tables up to date.

Late data is always accepted, so the jobs use neither watermarks nor a state store, which would grow
without bound. State lives in the warehouse tables, each of which stores its last processed batch id
alongside its data. A batch replayed after a restart skips the tables it has already written to.
"""
