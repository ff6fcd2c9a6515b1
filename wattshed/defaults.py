"""Default reference time for jobs.

Batch jobs take the current time as an argument and never read the system clock, so reruns are reproducible.
"""

from datetime import datetime

# The timestamp that jobs use as the current time unless overridden.
AS_OF = datetime(2025, 3, 20)
