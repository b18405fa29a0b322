"""Readers and writers for gavel's tables and topics."""
