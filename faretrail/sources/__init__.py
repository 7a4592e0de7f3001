"""File I/O layer: schemas, landed input, the store and result tables."""
