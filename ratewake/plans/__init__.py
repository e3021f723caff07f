"""The pipeline from landed files to Gold, plus its reporting and maintenance jobs."""
