"""Keeping stored tables current as feed fetches arrive, in batch or as a stream."""
