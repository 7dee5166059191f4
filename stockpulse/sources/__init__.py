"""Reading tables and topics, the table catalog, and event publishing."""
