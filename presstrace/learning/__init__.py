"""Machine learning models fitted to the binned readings."""
