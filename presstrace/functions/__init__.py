"""Column expression builders and array routines that run on executors."""
