"""DataFrame operators: readings, windows, dedupe, sink history, replay, offsets, profiles."""
