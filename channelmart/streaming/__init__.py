"""Streaming jobs that incrementally update tables from append-only landing directories.

Each run processes the data that arrived since the previous run and then exits. Late data is never dropped, since
an edit can apply to a post of any age, so there is no watermark and state cannot be evicted. The jobs therefore
keep their state in narrow keyed tables rather than in the state store, which would have to load the full
history into the executors on every run. A batch reads and rewrites only the slices that contain its keys.
"""
