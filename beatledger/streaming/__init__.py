"""Streaming jobs that update a result incrementally as new files arrive in a folder.

By default a job processes all available files, stops and returns the result. When restarted
with the same ``output``, it resumes from its checkpoint and reads only new files. Given a
``TriggerConfig`` with an interval, it keeps running.

No job sets a watermark: incidents can be reported months or years late and must still be counted.
"""
