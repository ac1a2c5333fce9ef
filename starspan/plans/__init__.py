"""The jobs that load the work-item warehouse, composed from the generic operators."""
