"""DataFrame -> DataFrame building blocks of the cleaning and analytics jobs."""
