"""DataFrame -> DataFrame operators for text retrieval, link analysis and regression."""
