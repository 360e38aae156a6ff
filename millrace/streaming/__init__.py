"""Streaming jobs that incrementally maintain tables.

Unless documented otherwise, jobs never drop late data and their results are independent of micro-batch boundaries:
a late row corrects earlier output. A job can be stopped at any point and restarted from the same directory without
changing its results.
"""
