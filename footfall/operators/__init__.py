"""DataFrame -> DataFrame operators.  None uses a Python UDF unless noted."""
