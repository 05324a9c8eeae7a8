"""DataFrame-to-DataFrame operators of the hot-spot analysis."""
