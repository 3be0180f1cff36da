"""Structured Streaming: a post source, the language and keyword filter, and the
checkpointed sentence-sentiment publisher."""
