"""Incremental and streaming maintenance of the current records and the fact."""
