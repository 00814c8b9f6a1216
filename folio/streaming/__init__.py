"""Incremental ingest over a stream of landing drops.

Each drop folder holds at most one allow-listed file per entity.  The
drop stream reads them with Structured Streaming's file source, one drop
per micro-batch in arrival order, with progress in a checkpoint folder so
that after a stop and restart every drop is applied exactly once.  The
stateful jobs keep their tables as one version per micro-batch (see
:mod:`folio.streaming.state`), which makes a replayed batch rewrite the
same version instead of applying twice.
"""
