"""Output sinks. Every sink can safely reprocess the same micro-batch."""
