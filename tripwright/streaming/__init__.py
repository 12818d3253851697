"""Event encoding and decoding, topic replays and Structured Streaming jobs."""
