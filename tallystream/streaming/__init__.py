"""Structured Streaming: the micro-batch runner, checkpoints and stateful operators."""
