"""Feature and score drift detection that works before labels are available."""
