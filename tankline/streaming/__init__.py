"""Structured Streaming versions of the load and quality jobs.

Every stream is checkpointed under a caller-given folder and run with an
``availableNow`` trigger: it processes everything that has arrived, then
stops, and a restart resumes exactly after the last committed batch.
"""
