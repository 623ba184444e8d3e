"""Structured Streaming jobs that keep the replayed tables and the report current."""

from starmend.streaming.replay_stream import ChangeStream, announce

__all__ = ["ChangeStream", "announce"]
