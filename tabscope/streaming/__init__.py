"""Structured Streaming jobs: the same operators applied to tables arriving as streams.

Stateless jobs (masking, reply extraction) use Spark's exactly-once file sink.
Stateful jobs keep their state as tables written once per micro-batch under
`state/epoch=N/run=<id>`: a batch replayed after a restart computes the same
content from the same inputs into a new run folder, and readers take one
committed run per epoch, so nothing is lost or counted twice.
"""
