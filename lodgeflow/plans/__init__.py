"""The rental pipeline and its reports, composed from the generic operators."""
