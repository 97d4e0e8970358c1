"""Multi-step jobs that write their results: loads, exports, views and refreshes."""
