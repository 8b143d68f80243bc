"""Structured Streaming jobs that update tables incrementally as rows and files arrive.

`uploads.load_arrivals` loads the files available in a folder and returns. Every other job returns
a configured `DataStreamWriter` that only needs a trigger:

    keep_patients_current(stream, path).trigger(processingTime="1 minute").start()

A job restarted on the same path resumes where it stopped. Late-arriving rows are always processed,
so there are no watermarks.
"""
