"""Structured Streaming jobs that incrementally update tables as tickets and changes arrive.

No job sets a watermark: the help desk and billing systems correct records months later, so late
data is never dropped. Each job stores its checkpoint next to its table and resumes on restart.
"""
