"""Column expressions and the numeric helpers used by the audio functions."""
