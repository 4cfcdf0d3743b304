"""Model quality and cost metrics for scored, labelled transactions."""
