"""End-to-end publication plans composed from the operators."""
