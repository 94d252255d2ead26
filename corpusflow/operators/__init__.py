"""DataFrame -> DataFrame operators built from Spark SQL built-ins."""
