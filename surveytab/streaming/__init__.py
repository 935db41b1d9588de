"""Streaming jobs that keep tabulations current while interviews and deliveries arrive."""
