"""The layers maintained incrementally from streams of raw rows."""
