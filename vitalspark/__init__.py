"""vitalspark: Spark jobs for personal health records across many subjects.

Raw tracker exports (meals, workouts, smart-scale readings) and lab-report
text are cleaned, rolled up into daily tables keyed by (subject_id, date),
loaded with repeatable keyed merges, checked for quality and joined into one
daily view for dashboards and CSV downloads.  Every operator is a function
from DataFrames to a DataFrame built from Spark's own column functions, so
Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
