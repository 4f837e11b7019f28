"""Column expressions for names, and array routines that run on executors."""
