"""Streaming jobs that update their results incrementally as transactions arrive.

A job takes a streaming DataFrame and an output folder, and returns the started query. The folder
is a `Table` and also holds the stream's checkpoint, so a restarted job resumes where it left off.
Late data is never dropped, so no job uses a watermark.
"""
