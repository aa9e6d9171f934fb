"""End-to-end plans: the query catalogue, and the weekly and daily runs."""
