"""Tables updated incrementally with each load, rather than rebuilt as in the batch layers."""
