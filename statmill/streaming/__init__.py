"""Streaming jobs.

Each job processes all available input, stops, and returns the current contents of its output table.
Restarting with the same ``target`` resumes where it left off, even after a crash. Late data is
never dropped, so no job uses a watermark, and results do not depend on arrival order.
"""
