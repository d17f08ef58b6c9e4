"""Structured Streaming: file streams into tables, incremental loads and keyed
change application, all restartable from their checkpoints."""
