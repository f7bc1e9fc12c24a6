"""Running streaming queries: drain what is available and stop, or run continuously until caught up."""

from tidelake.streaming.runner import await_all, await_caught_up, commit_history, drain_once, stop_all

__all__ = ["await_all", "await_caught_up", "commit_history", "drain_once", "stop_all"]
