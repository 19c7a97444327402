"""End-to-end proximity jobs built from the operators."""
