"""Streaming jobs that update provisional metrics as data arrives between the monthly runs.

No stream uses a watermark, so late data is never dropped and results match a batch run over the full input.
Each job stores its tables and checkpoint in one directory. When restarted on that directory, it resumes from the
checkpoint without losing or duplicating a batch.
"""
