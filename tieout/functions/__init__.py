"""Expression helpers for referencing columns and comparing, parsing and normalizing values."""
