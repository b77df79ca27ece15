"""DataFrame -> DataFrame operators of the settlement reports."""
