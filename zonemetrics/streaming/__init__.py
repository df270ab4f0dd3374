"""Structured Streaming jobs.

Every ``start_*`` function takes input streams, sinks and a checkpoint directory, and returns its running query.
A job restarted from the same checkpoint resumes without losing or duplicating output.
With ``every_s`` set, it runs until stopped; otherwise it processes the available data and terminates.
"""
