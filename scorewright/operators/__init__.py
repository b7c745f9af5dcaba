"""DataFrame operators of the scoring pipeline and its reports."""
