"""Writers for results: files, typed CSV tables, list stores and topics."""
