"""Inputs and outputs: input tables, pipe-delimited feeds and result sinks."""
