"""Report plans composed from the operators, and end-to-end runs."""
