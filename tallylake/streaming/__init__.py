"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late payment events must never be dropped, so there is no watermark and a state store would grow without bound. State
is kept in the stored tables instead. Each commit records its micro-batch ID, and tables skip batches they have
already committed, which gives every sink exactly-once semantics across restarts.
"""
