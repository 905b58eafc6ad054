"""Writers: headed text files (plain or gzip) and topics."""
