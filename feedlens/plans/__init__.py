"""End-to-end jobs and the named reports built on the operators."""
