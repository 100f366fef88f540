"""Structured Streaming jobs that keep the lake up to date.

Each job takes a streaming DataFrame and returns a :class:`~.runner.StreamJob` that is ready to run.
Jobs set no watermark, because payroll corrections arrive months late and must not be dropped.
"""
