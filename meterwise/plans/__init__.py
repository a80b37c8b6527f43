"""Report plans composed from the operators, and the export jobs that write them."""
