"""DataFrame -> DataFrame building blocks, usable with ``DataFrame.transform``."""
