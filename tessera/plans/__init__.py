"""Whole jobs: batch jobs over a data folder or CSV exports, stream jobs from topics, replays."""
