"""Reading and writing the shop's tables, files and topics."""
