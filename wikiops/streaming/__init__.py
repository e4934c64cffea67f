"""Streaming jobs that consume the recent-changes feed or the pending-changes polls.

Each job maintains a table in its `output` folder and returns that table. By default, a job
processes all available input and stops; restarting it with the same `output` resumes from the
checkpoint. Set `every` to a trigger interval, such as ``"15 minutes"``, to keep it running.

Events can be duplicated, out of order or days late, and none may be lost. A watermark would drop
late events, and operator state would grow unbounded without one. The streams are therefore
stateless: each micro-batch is merged into persisted tables. Log reads are pruned to the batch's
range, and only the batch's keys are shuffled and rewritten in keyed tables. Every merge is
idempotent, so replaying a batch after a restart has no effect.
"""
