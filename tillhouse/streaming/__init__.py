"""Structured Streaming jobs that update tables incrementally and resume from a checkpoint.

No job uses a watermark, because late-arriving sales must always count toward their event date.
`every` sets the trigger interval, such as "1 minute". Without it, a job processes the available
data and stops.
"""
