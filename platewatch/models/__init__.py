"""Models trained on the inspection history.

Where possible, identical training rows are aggregated into weighted rows before fitting. Every
model's size is either fixed or checked against a limit, regardless of data volume.
"""

from datetime import date

# Train/test cutoff: models evaluated on later visits are trained only on visits before this date.
DEFAULT_CUTOFF = date(2024, 7, 1)
