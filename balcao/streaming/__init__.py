"""Structured Streaming jobs over landing folders.

Each call processes the available files and returns; the next resumes from the checkpoint. Sale
corrections can arrive arbitrarily late and quotes never expire, so there is no watermark, and state
is stored in warehouse tables instead of in executor memory.
"""
