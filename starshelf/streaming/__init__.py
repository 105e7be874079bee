"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job processes the available data, stops and returns its table; with ``follow`` it keeps
running instead. When restarted with the same ``output_dir``, it resumes from its checkpoint. No job
uses a watermark, so late data is never dropped.
"""
