"""Generic SQL expression builders and DataFrame helpers with no business logic."""
