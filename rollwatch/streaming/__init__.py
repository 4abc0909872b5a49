"""Structured Streaming jobs that incrementally update stored tables.

The jobs use no watermarks because reports can arrive months late and late data must not be dropped.
Each job stores its checkpoint in its output folder, processes the available data and exits. On restart
it resumes from the checkpoint. Pass a ``poll`` interval to keep it running instead.
"""
