"""DataFrame operators of the planning run, composable with ``DataFrame.transform``."""
