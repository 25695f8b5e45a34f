"""Structured Streaming jobs that keep maintained tables current from the change feed."""

from reglink.streaming.feeds import CHANGE_SCHEMA, read_change_stream
from reglink.streaming.jobs import start_match_stream, start_subscription_stream

__all__ = ["CHANGE_SCHEMA", "read_change_stream", "start_match_stream", "start_subscription_stream"]
