"""Structured Streaming versions of the jobs.  Each job reads a stream,
keeps its progress in a checkpoint folder and writes through a sink that
tolerates a replayed micro-batch, so a stop and restart gives the same
final table with nothing lost or doubled."""
