"""Composite jobs: the clients run, the sales job, rebuilds and the reports built on their output."""
